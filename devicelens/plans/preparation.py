"""Preparation jobs: labels, splits, fitted encodings, records and supervised bins.

The fit rows of every fitted step are the labelled packets of supported classes
(exact device-name match, one row per packet id, classes with at least 400 rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicelens import presets
from devicelens.operators import binning, clean, features, labels, sampling, schema
from devicelens.operators.joins import small_side
from devicelens.sources.tables import PacketTables
from devicelens.sources.workspace import work_table

PID = presets.PACKET_ID


def _fit(t: PacketTables) -> DataFrame:
    return labels.fit_rows(t.packets, t.device_labels)


def _roles(t: PacketTables) -> schema.ColumnRoles:
    return schema.roles_for(t.packets, t.role_lists)


def map_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Packets with their class through the exact device-name map."""
    t = PacketTables(spark, base_dir)
    out = labels.map_labels(t.packets, t.device_labels)
    if out.isEmpty():
        raise ValueError("no packet maps to a device class")
    return out.select(PID, F.col(presets.DEVICE_COLUMN).alias("device"), "device_class")


def reconcile_device_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Suggest a class for devices whose names differ from a listed one in case, blanks or Unicode form only."""
    t = PacketTables(spark, base_dir)
    return labels.reconcile_device_names(t.packets, t.device_labels)


def min_class_support(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classes with at least 400 labelled packets."""
    t = PacketTables(spark, base_dir)
    return labels.supported_classes(labels.map_labels(t.packets, t.device_labels))


def filter_attrition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Packets lost to the label map and the support filter, and kept."""
    t = PacketTables(spark, base_dir)
    return labels.filter_attrition(t.packets, t.device_labels)


def class_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Packets and share per kept class."""
    return labels.class_distribution(_fit(PacketTables(spark, base_dir)))


def attach_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each mapped packet with its class as ``target``."""
    t = PacketTables(spark, base_dir)
    return labels.attach_labels(t.packets, t.device_labels)


def encode_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class codes in code-point order."""
    return labels.encode_label(PacketTables(spark, base_dir).device_labels)


def stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact 70/15/15 split per class, fixed by the seed."""
    fit = _fit(PacketTables(spark, base_dir)).select(PID, "device_class")
    return sampling.stratified_split(fit, "device_class").select(PID, "split", "device_class")


def tag_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each packet tagged with its split name, stacked from the three splits."""
    split = stratified_split(spark, base_dir)
    parts = [
        sampling.tag_rows(split.filter(F.col("split") == s).select(PID), s, "tag")
        for s in ("train", "val", "test")
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def random_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Independent 65/15/20 draw per labelled packet."""
    t = PacketTables(spark, base_dir)
    rows = labels.map_labels(t.packets, t.device_labels).select(PID)
    return sampling.random_split(rows)


def _clean_fit(t: PacketTables, token=presets.MISSING_TOKEN, mode="full") -> tuple[DataFrame, schema.ColumnRoles]:
    roles = _roles(t).require_features()
    return features.clean_frame(_fit(t), roles, missing_token=token, categorical_mode=mode), roles


def cap_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 30 most frequent values of each high-cardinality categorical."""
    t = PacketTables(spark, base_dir)
    fit, roles = _clean_fit(t, mode="blank")
    cols = [c for c in roles.categorical if c in roles.high_cardinality]
    return features.fit_category_caps(fit, cols)


def impute_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median of every numeric over the fit rows."""
    fit, roles = _clean_fit(PacketTables(spark, base_dir))
    fit = work_table(fit.select(*roles.numeric), "fit-numerics")  # read more than once
    return features.fit_medians(fit, list(roles.numeric))


def approx_impute_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-based median of every numeric, rank error about 1e-4."""
    fit, roles = _clean_fit(PacketTables(spark, base_dir))
    return features.fit_approx_medians(fit, list(roles.numeric))


def impute_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and count of present values of every numeric."""
    fit, roles = _clean_fit(PacketTables(spark, base_dir))
    return features.fit_means(fit, list(roles.numeric))


def _state_dict(df: DataFrame, key: str, *values: str) -> dict:
    """Collect a per-column state table (one row per feature column)."""
    out = {}
    for r in df.collect():
        out[r[key]] = r[values[0]] if len(values) == 1 else tuple(r[v] for v in values)
    return out


def standard_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and population std of median-filled numerics."""
    fit, roles = _clean_fit(PacketTables(spark, base_dir))
    fit = work_table(fit.select(*roles.numeric), "fit-numerics")  # read more than once
    nums = list(roles.numeric)
    med = _state_dict(features.fit_medians(fit, nums), "column_name", "median")
    return features.fit_filled_scale(fit, nums, med)


def floored_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and floored population std of mean-filled numerics, single precision."""
    fit, roles = _clean_fit(PacketTables(spark, base_dir))
    nums = list(roles.numeric)
    means = _state_dict(features.fit_means(fit, nums), "column_name", "mean")
    stats = features.fit_filled_scale(fit, nums, means, floor=1e-6)
    return stats.select(
        "column_name", F.col("mean").cast("float").alias("mean"), F.col("std").cast("float").alias("std")
    )


def ordinal_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted codes per categorical value, fitted on all fit rows."""
    fit, roles = _clean_fit(PacketTables(spark, base_dir))
    return features.fit_ordinal_codes(fit, list(roles.categorical))


def vocabulary_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct values of each categorical over all splits together."""
    fit, roles = _clean_fit(PacketTables(spark, base_dir))
    return features.vocabulary(fit, list(roles.categorical))


def category_cardinalities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vocabulary size per categorical with and without the missing value."""
    fit, roles = _clean_fit(PacketTables(spark, base_dir), token=None)
    return features.category_cardinalities(fit, list(roles.categorical))


def _codes_and_offsets(fit: DataFrame, cats: list[str]):
    codes = work_table(features.fit_ordinal_codes(fit, cats), "category-codes")
    card = _state_dict(codes.select("column_name", "cardinality").distinct(), "column_name", "cardinality")
    cards = [1] + [int(card.get(c, 0)) for c in cats]
    return codes, features.token_offsets(cards)


def token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Global token ids and mask ids per fit packet (leading token at position 0)."""
    fit, roles = _clean_fit(PacketTables(spark, base_dir))
    cats = list(roles.categorical)
    codes, offsets = _codes_and_offsets(fit, cats)
    coded = features.encode_codes(fit.select(PID, *cats), codes, cats)
    full = F.concat(F.array(F.lit(0).cast("long")), F.col("codes"))
    mask = F.array(*[F.lit(1) for _ in range(len(cats) + 1)])
    return coded.select(
        PID,
        features.token_ids_expr(full, offsets).alias("token_ids"),
        features.mask_ids_expr(mask).alias("mask_ids"),
    )


def assemble_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model records: category ids with a leading token, scaled numerics, label, masks."""
    t = PacketTables(spark, base_dir)
    fit, roles = _clean_fit(t)
    fit = work_table(fit, "fit-rows")  # read more than once
    cats, nums = list(roles.categorical), list(roles.numeric)
    codes = work_table(features.fit_ordinal_codes(fit, cats), "category-codes")
    med = _state_dict(features.fit_medians(fit, nums), "column_name", "median")
    filled = features.fill_values(fit, med)
    stats = _state_dict(features.fit_filled_scale(fit, nums, med), "column_name", "mean", "std")
    scaled = features.apply_scale(filled, stats)
    coded = features.encode_codes(scaled, codes, cats)
    label_codes = small_side(labels.encode_label(t.device_labels))
    rows = coded.join(label_codes.withColumnRenamed("code", "label"), "device_class")
    return rows.select(
        PID,
        F.concat(F.array(F.lit(0).cast("long")), F.col("codes")).alias("cat_ids"),
        F.array(*[F.lit(1) for _ in range(len(cats) + 1)]).alias("cat_mask"),
        F.array(*[F.col(c).cast("float") for c in nums]).alias("num"),
        F.array(*[F.lit(1) for _ in nums]).alias("num_mask"),
        F.col("label").cast("int"),
    )


def class_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gini-tree bin edges (at most 64 bins) per numeric over the fit rows."""
    fit, roles = _clean_fit(PacketTables(spark, base_dir))
    return binning.fit_class_bins(fit, list(roles.numeric), "device_class")


def regression_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Squared-error-tree bin edges per numeric, target eth_size."""
    t = PacketTables(spark, base_dir)
    roles = _roles(t)
    target = "eth_size"
    rows = labels.distinct_packets(t.packets)
    nums = [c for c in roles.numeric if c != target]
    parsed = rows.select(
        clean.numeric_expr(rows, target).alias("_target"),
        *[clean.numeric_expr(rows, c).alias(c) for c in nums],
    ).filter(F.col("_target").isNotNull())
    return binning.fit_regression_bins(parsed, nums, "_target")


def bin_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity and bounds of saved bin edges."""
    return binning.bin_summary(PacketTables(spark, base_dir).feature_bins)


def piecewise_linear_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-bin fractions of saved edges, outer edges at the fit minimum and maximum."""
    t = PacketTables(spark, base_dir)
    summary = binning.bin_summary(t.feature_bins).filter("valid")
    present = [r["feature"] for r in summary.select("feature").collect() if r["feature"] in t.packets.columns]
    if not present:
        raise ValueError("no valid saved bin edges name a packets column")
    width = summary.filter(F.col("feature").isin(present)).select(F.max("bins")).first()[0]
    rows = labels.distinct_packets(t.packets)
    parsed = rows.select(PID, *[clean.numeric_expr(rows, c).alias(c) for c in present])
    fit = labels.map_labels(t.packets, t.device_labels)
    fit_parsed = fit.select(*[clean.numeric_expr(fit, c).alias(c) for c in present])
    ranges = features._columns_to_rows(
        fit_parsed.agg(
            *[F.min(c).alias(f"lo_{i}") for i, c in enumerate(present)],
            *[F.max(c).alias(f"hi_{i}") for i, c in enumerate(present)],
        ),
        present,
        [("lo", "lo_{}", "double", None), ("hi", "hi_{}", "double", None)],
    ).withColumnRenamed("column_name", "feature")
    edges = t.feature_bins.join(summary.select("feature"), "feature", "left_semi")
    e = F.col("edges")
    first, last = F.element_at(e, 1), F.element_at(e, -1)
    inner = F.slice(e, 2, F.size(e) - 2)
    bounded = edges.join(ranges, "feature").select(
        "feature",
        F.concat(
            F.array(F.when(first == float("-inf"), F.col("lo")).otherwise(first)),
            inner,
            F.array(F.when(last == float("inf"), F.col("hi")).otherwise(last)),
        ).alias("edges"),
    )
    long = features.to_long(parsed, present, (PID,)).withColumnRenamed("column_name", "feature")
    long = long.withColumn("value", F.col("value").cast("double"))
    joined = long.join(F.broadcast(bounded), "feature")
    return joined.select(
        PID, "feature", binning.piecewise_linear(F.col("value"), F.col("edges"), int(width)).alias("encoding")
    )


def fourier_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sine and cosine features at fixed frequencies for every present numeric value."""
    t = PacketTables(spark, base_dir)
    nums = list(_roles(t).numeric)
    parsed = clean.coerce_numeric(t.packets, nums)
    long = features.to_long_numeric(parsed, nums, (PID,))
    return long.select(PID, F.col("column_name").alias("feature"), binning.fourier_features(F.col("value")).alias("features"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

LABELLED_CTE = """
labelled AS (
    SELECT DISTINCT p.packet_id, p.device_mac, l.device_class
    FROM packets p JOIN device_labels l ON p.device_mac = l.device_name
),
class_counts AS (SELECT device_class, count(*) AS packets FROM labelled GROUP BY device_class),
kept AS (SELECT * FROM class_counts WHERE packets >= 400)"""

MAP_LABELS_SQL = f"WITH {LABELLED_CTE} SELECT packet_id, device_mac AS device, device_class FROM labelled"

MIN_CLASS_SUPPORT_SQL = f"WITH {LABELLED_CTE} SELECT device_class, packets FROM kept"

ATTACH_LABELS_SQL = f"WITH {LABELLED_CTE} SELECT packet_id, device_mac, device_class AS target FROM labelled"

CLASS_DISTRIBUTION_SQL = f"""
WITH {LABELLED_CTE}
SELECT device_class, packets, 100.0 * packets / (SELECT sum(packets) FROM kept) AS percentage,
       (SELECT count(*) FROM kept)::INT AS classes
FROM kept
"""

FILTER_ATTRITION_SQL = f"""
WITH {LABELLED_CTE},
ids AS (SELECT DISTINCT packet_id FROM packets)
SELECT (SELECT count(*) FROM ids) AS input_rows,
       (SELECT count(*) FROM ids) - (SELECT count(*) FROM labelled) AS lost_unmapped,
       (SELECT count(*) FROM labelled WHERE device_class NOT IN (SELECT device_class FROM kept)) AS lost_rare,
       (SELECT count(*) FROM labelled WHERE device_class IN (SELECT device_class FROM kept)) AS kept
"""

ENCODE_LABEL_SQL = """
SELECT device_class, (row_number() OVER (ORDER BY device_class) - 1)::INT AS code
FROM (SELECT DISTINCT device_class FROM device_labels)
"""

BIN_SUMMARY_SQL = """
WITH v AS (
    SELECT feature, edges,
           coalesce(edges IS NOT NULL AND len(edges) >= 2
                    AND len(list_filter(range(1, len(edges)), lambda i: edges[i] >= edges[i + 1])) = 0, false) AS valid
    FROM feature_bins
)
SELECT feature, valid,
       CASE WHEN valid THEN len(edges) - 1 END::INT AS bins,
       CASE WHEN valid THEN edges[1:len(edges) - 1] END AS lower,
       CASE WHEN valid THEN edges[2:len(edges)] END AS upper,
       (SELECT avg(len(edges) - 1) FROM v WHERE valid) AS mean_bins
FROM v
"""
