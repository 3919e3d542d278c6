"""Device curation: counts, distribution reports, keyword categories, balancing.

Per-row work is one aggregation (packets per device, with map-side partial counts);
everything after it runs on the per-device table, which is orders of magnitude
smaller than the packets. Keyword rules are matched per device, not per packet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from devicelens import presets
from devicelens.operators.joins import small_side, small_table
from devicelens.operators.sampling import rank_within_groups

PID = presets.PACKET_ID


def device_packet_counts(packets: DataFrame, device_col: str = presets.DEVICE_COLUMN) -> DataFrame:
    """Distinct packets per device name as stored, the null device included.

    Distinct (device, packet_id) pairs are shuffled by both columns, so a hot device is
    spread over all reducers; the count per device then combines map-side. Copies of
    a packet share its device, so the counts sum to the table's distinct packets.
    """
    return (
        packets.select(F.col(device_col).alias("device"), PID)
        .distinct()
        .groupBy("device")
        .agg(F.count(F.lit(1)).alias("packets"))
    )


def device_counts(packets: DataFrame, device_col: str = presets.DEVICE_COLUMN) -> DataFrame:
    """Distinct packets per non-null device name as stored: ``(device, packets)``."""
    return device_packet_counts(packets, device_col).filter(F.col("device").isNotNull())


def distribution_from_counts(all_counts: DataFrame) -> DataFrame:
    """Per device: packets and percentage of all packets (the null device in the denominator)."""
    total = all_counts.agg(F.sum("packets")).scalar()  # a scalar subquery, planned lazily
    return all_counts.filter(F.col("device").isNotNull()).select(
        "device",
        "packets",
        F.round(F.lit(100.0) * F.col("packets") / total, 2).alias("percentage"),
    )


def entity_distribution(packets: DataFrame, device_col: str = presets.DEVICE_COLUMN) -> DataFrame:
    """Packets per device and its percentage of all packets, rounded half away from zero."""
    return distribution_from_counts(device_packet_counts(packets, device_col))


def entity_count_stats(counts: DataFrame) -> DataFrame:
    """Summary of packets per device (sample standard deviation; exact median)."""
    c = F.col("packets")
    return counts.agg(
        F.count(F.lit(1)).alias("devices"),
        F.sum(c).alias("packets"),
        (F.sum(c) / F.count(F.lit(1))).alias("per_device"),
        F.max(c).alias("max_count"),
        F.min(c).alias("min_count"),
        F.median(c).cast("double").alias("median_count"),
        F.avg(c).alias("mean_count"),
        F.stddev_samp(c).alias("std_count"),
    )


def count_bands(spark, bands=presets.COUNT_BANDS) -> DataFrame:
    rows = []
    for i, (label, lo) in enumerate(bands):
        hi = bands[i + 1][1] if i + 1 < len(bands) else None
        rows.append((label, i, lo, hi))
    return spark.createDataFrame(rows, "band string, band_order int, lo long, hi long")


def entity_count_histogram(counts: DataFrame, bands=presets.COUNT_BANDS) -> DataFrame:
    """Devices per left-closed count band, every band present, share of all devices."""
    band_expr = None
    for i in range(len(bands) - 1, -1, -1):
        label, lo = bands[i]
        band_expr = (
            F.when(F.col("packets") >= lo, label)
            if band_expr is None
            else band_expr.when(F.col("packets") >= lo, label)
        )
    per_band = counts.groupBy(band_expr.alias("band")).agg(
        F.count(F.lit(1)).alias("devices")
    )
    all_devices = counts.select(F.count(F.lit(1))).scalar()
    table = count_bands(counts.sparkSession, bands)
    return (
        table.join(per_band, "band", "left")
        .select(
            "band",
            "band_order",
            F.coalesce(F.col("devices"), F.lit(0)).cast("long").alias("devices"),
            (F.lit(100.0) * F.coalesce(F.col("devices"), F.lit(0)) / all_devices).alias(
                "percentage"
            ),
        )
    )


def _substrings(text: F.Column, lengths: list[int]) -> F.Column:
    """All distinct substrings of ``text`` that have one of the ``lengths``."""
    n = F.length(text)
    fitting = F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda m: m <= n)
    return F.array_distinct(
        F.flatten(
            F.transform(
                fitting,
                lambda m: F.transform(
                    F.sequence(F.lit(1), n - m + 1), lambda s: F.substring(text, s, m)
                ),
            )
        )
    )


def keyword_categorize(
    counts: DataFrame,
    keywords: DataFrame,
    min_records: int = presets.MIN_RECORDS,
) -> DataFrame:
    """Status and category per device with at least ``min_records`` packets.

    Matching is an equi-join of each lower-cased name's substrings, as long as some
    keyword is, against the keyword table; a priority-0 hit denies the device, otherwise
    the lowest priority hit names its category, otherwise it is uncertain.
    """
    devices = counts.filter(F.col("packets") >= min_records)
    lengths = sorted(keywords.agg(F.collect_set(F.length("keyword"))).first()[0])
    subs = devices.select(
        "device", F.explode(_substrings(F.lower(F.col("device")), lengths)).alias("keyword")
    )
    rules = small_side(keywords.select("keyword", "priority", "category").distinct())
    hits = subs.join(rules, "keyword", "inner").groupBy("device").agg(
        F.max((F.col("priority") == 0).cast("int")).alias("_denied"),
        F.min_by(
            F.when(F.col("priority") > 0, F.col("category")),
            F.when(F.col("priority") > 0, F.col("priority")),
        ).alias("_category"),
    )
    out = devices.join(hits, "device", "left")
    status = (
        F.when(F.col("_denied") == 1, "denied")
        .when(F.col("_category").isNotNull(), "categorized")
        .otherwise("uncertain")
    )
    return out.select(
        "device",
        "packets",
        status.alias("status"),
        F.when(status == "categorized", F.col("_category")).alias("category"),
    )


def apply_category_overrides(
    categorized: DataFrame, overrides: DataFrame, keywords: DataFrame
) -> DataFrame:
    """Uncertain devices take an exact-name override if it names a known non-deny category."""
    known = keywords.filter(F.col("priority") > 0).select("category").distinct()
    valid = small_side(
        overrides.join(small_side(known), "category", "left_semi").select(
            F.col("device"), F.col("category").alias("_override")
        )
    )
    joined = categorized.join(valid, "device", "left")
    take = (F.col("status") == "uncertain") & F.col("_override").isNotNull()
    return joined.select(
        "device",
        "packets",
        F.when(take, "categorized").otherwise(F.col("status")).alias("status"),
        F.when(take, F.col("_override")).otherwise(F.col("category")).alias("category"),
        take.alias("overridden"),
    )


def curated_devices(
    packets: DataFrame,
    keywords: DataFrame,
    overrides: DataFrame,
    min_records: int = presets.MIN_RECORDS,
    device_col: str = presets.DEVICE_COLUMN,
    counts: DataFrame | None = None,
) -> DataFrame:
    """``(device, packets, status, category, overridden)`` after keywords and overrides.

    ``counts`` may pass precomputed :func:`device_counts` to save a pass over packets.
    """
    if counts is None:
        counts = device_counts(packets, device_col)
    return apply_category_overrides(
        keyword_categorize(counts, keywords, min_records), overrides, keywords
    )


def category_rollup(curated: DataFrame) -> DataFrame:
    """Devices and packets per (status, category), plus a total over categorised rows."""
    grouped = curated.groupBy("status", "category").agg(
        F.count(F.lit(1)).alias("devices"), F.sum("packets").alias("packets")
    )
    total = (
        curated.filter(F.col("status") == "categorized")
        .agg(F.count(F.lit(1)).alias("devices"), F.sum("packets").alias("packets"))
        .select(
            F.lit("total").alias("status"),
            F.lit(None).cast("string").alias("category"),
            "devices",
            F.coalesce(F.col("packets"), F.lit(0)).cast("long").alias("packets"),
        )
    )
    return grouped.unionByName(total)


def top_per_group(curated: DataFrame, denied_top: int = 10, uncertain_top: int = 15) -> DataFrame:
    """Devices ranked by packets within each category; top denied and uncertain devices."""
    w = Window.partitionBy("status", "category").orderBy(F.desc("packets"), "device")
    ranked = curated.withColumn("rank", F.row_number().over(w).cast("int"))
    keep = (
        (F.col("status") == "categorized")
        | ((F.col("status") == "denied") & (F.col("rank") <= denied_top))
        | ((F.col("status") == "uncertain") & (F.col("rank") <= uncertain_top))
    )
    return ranked.filter(keep).select("status", "category", "rank", "device", "packets")


def _ranked_top(counts: DataFrame, name_col: str, n: int, total, kind: str) -> DataFrame:
    top = counts.orderBy(F.desc("packets"), F.col(name_col)).limit(n)
    w = Window.orderBy(F.desc("packets"), F.col(name_col))
    return top.select(
        F.lit(kind).alias("kind"),
        F.row_number().over(w).cast("int").alias("rank"),
        F.col(name_col).alias("name"),
        "packets",
        (F.lit(100.0) * F.col("packets") / total).alias("share"),
    )


def top_entities(
    packets: DataFrame,
    labelled: DataFrame,
    n_devices: int = 20,
    n_classes: int = 5,
    device_col: str = presets.DEVICE_COLUMN,
) -> DataFrame:
    """The largest devices (share of all packets) and classes (share of labelled ones)."""
    all_counts = device_packet_counts(packets, device_col)  # one pass: devices and the total
    devices = _ranked_top(
        all_counts.filter(F.col("device").isNotNull()), "device", n_devices,
        all_counts.agg(F.sum("packets")).scalar(), "device",
    )
    classes = labelled.groupBy("device_class").agg(F.count(F.lit(1)).alias("packets"))
    class_total = labelled.select(F.count(F.lit(1))).scalar()
    return devices.unionByName(
        _ranked_top(classes, "device_class", n_classes, class_total, "class")
    )


def keep_entities(
    packets: DataFrame, selected: DataFrame, device_col: str = presets.DEVICE_COLUMN
) -> DataFrame:
    """Distinct packets of the selected devices (semi-join on the exact name)."""
    chosen = small_table(selected.select(F.col("device").alias(device_col)), "selected-devices")
    return packets.join(chosen, device_col, "left_semi").dropDuplicates([PID]).select(
        packets.columns
    )


def final_count_expr(
    n: F.Column, min_samples: int = presets.MIN_SAMPLES, max_samples: int = presets.MAX_SAMPLES
) -> F.Column:
    return F.when(n < min_samples, F.lit(0)).otherwise(F.least(n, F.lit(max_samples))).cast(
        "long"
    )


def balance_audit(
    curated: DataFrame,
    min_samples: int = presets.MIN_SAMPLES,
    max_samples: int = presets.MAX_SAMPLES,
) -> DataFrame:
    """Per categorised device: original and final counts and whether it is included."""
    final = final_count_expr(F.col("packets"), min_samples, max_samples)
    return curated.filter(F.col("status") == "categorized").select(
        "device",
        "category",
        F.col("packets").alias("original_count"),
        final.alias("final_count"),
        (final > 0).alias("included"),
    )


def balance_undersample(
    packets: DataFrame,
    curated: DataFrame,
    min_samples: int = presets.MIN_SAMPLES,
    max_samples: int = presets.MAX_SAMPLES,
    seed: int = presets.SEED,
    device_col: str = presets.DEVICE_COLUMN,
) -> DataFrame:
    """Exactly min(n, max_samples) distinct packets per categorised device with n >= min_samples."""
    eligible = curated.filter(
        (F.col("status") == "categorized") & (F.col("packets") >= min_samples)
    ).select(
        F.col("device").alias(device_col), "category", F.col("packets").alias("_n")
    )
    eligible = small_table(eligible, "eligible-devices")
    rows = packets.join(eligible, device_col, "inner").dropDuplicates([PID])
    ranked = rank_within_groups(rows, [device_col], PID, seed, "balance")
    return ranked.filter(F.col("_rank") <= F.least(F.col("_n"), F.lit(max_samples))).drop(
        "_rank", "_n"
    )


def balance_oversample(
    packets: DataFrame,
    curated: DataFrame,
    min_samples: int = presets.MIN_SAMPLES,
    max_samples: int = presets.MAX_SAMPLES,
    drop_below: int = 1,
    seed: int = presets.SEED,
    device_col: str = presets.DEVICE_COLUMN,
) -> DataFrame:
    """Each device brought to t = clamp(n, min, max): t div n copies plus t mod n sampled rows."""
    eligible = curated.filter(
        (F.col("status") == "categorized") & (F.col("packets") >= drop_below)
    ).select(F.col("device").alias(device_col), F.col("packets").alias("_n"))
    eligible = small_table(eligible, "eligible-devices")
    rows = packets.join(eligible, device_col, "inner").dropDuplicates([PID])
    ranked = rank_within_groups(rows, [device_col], PID, seed, "balance")
    n = F.col("_n")
    t = F.least(F.greatest(n, F.lit(min_samples)), F.lit(max_samples))
    copies = F.floor(t / n).cast("int") + (F.col("_rank") <= F.pmod(t, n)).cast("int")
    return (
        ranked.withColumn("_copies", copies)
        .filter(F.col("_copies") > 0)
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)))
        .drop("_rank", "_n", "_copies")
    )


def balance_summary(audit: DataFrame, min_samples: int = presets.MIN_SAMPLES,
                    max_samples: int = presets.MAX_SAMPLES) -> DataFrame:
    """Rows per balancing action (skipped, down, kept) and an 'all' row with the mean."""
    n = F.col("original_count")
    action = (
        F.when(n < min_samples, "skipped").when(n > max_samples, "down").otherwise("kept")
    )
    per_action = audit.groupBy(action.alias("action")).agg(
        F.count(F.lit(1)).alias("devices"),
        F.sum("original_count").alias("rows_before"),
        F.sum("final_count").alias("rows_after"),
    ).select("*", F.lit(None).cast("double").alias("mean_after"))
    overall = audit.agg(
        F.count(F.lit(1)).alias("devices"),
        F.coalesce(F.sum("original_count"), F.lit(0)).cast("long").alias("rows_before"),
        F.coalesce(F.sum("final_count"), F.lit(0)).cast("long").alias("rows_after"),
        F.count_if(n >= min_samples).alias("_kept"),
    ).select(
        F.lit("all").alias("action"),
        "devices",
        "rows_before",
        "rows_after",
        F.try_divide(F.col("rows_after").cast("double"), F.col("_kept")).alias("mean_after"),
    )
    return per_action.unionByName(overall)


def category_counts_json(audit: DataFrame) -> DataFrame:
    """One-row processing summary: devices per category (skipped included), totals."""
    per_cat = audit.groupBy("category").agg(F.count(F.lit(1)).alias("devices"))
    # One entry per category: a handful of rows, safe to gather into one map.
    return per_cat.agg(
        F.map_from_entries(
            F.sort_array(F.collect_list(F.struct("category", "devices")))
        ).alias("devices_per_category"),
    )



def approx_daily_device_counts(
    packets: DataFrame, device_col: str = presets.DEVICE_COLUMN, rsd: float = 0.005
) -> DataFrame:
    """Distinct packets per (device, day of frame_time) from HyperLogLog sketches.

    Sketches merge map-side, so no packet id is shuffled; ``rsd`` is the relative
    standard deviation of each estimate (0.005: 65,536 registers per group, near-exact for small groups).
    """
    return (
        packets.filter(F.col(device_col).isNotNull())
        .groupBy(F.col(device_col).alias("device"), F.to_date("frame_time").alias("day"))
        .agg(F.approx_count_distinct(PID, rsd).alias("packets"))
    )


def device_protocol_mix(packets: DataFrame, device_col: str = presets.DEVICE_COLUMN) -> DataFrame:
    """Per device and capture day: distinct packets per transport protocol and their share.

    Shows how a device's traffic mix moves over days (a plug that starts speaking TCP
    to new hosts, a camera whose UDP share drops), one aggregation over the packets.
    """
    from devicelens.operators.clean import protocol_expr

    rows = packets.select(
        PID,
        F.col(device_col).alias("device"),
        F.to_date("frame_time").alias("day"),
        protocol_expr(packets).alias("protocol"),
    ).filter(F.col("device").isNotNull()).dropDuplicates([PID])
    per = rows.groupBy("device", "day", "protocol").agg(F.count(F.lit(1)).alias("packets"))
    day_total = F.sum("packets").over(Window.partitionBy("device", "day"))
    return per.withColumn("share", F.lit(100.0) * F.col("packets") / day_total)
