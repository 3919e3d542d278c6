"""Fitted feature transforms: category caps, imputers, ordinal codes, scalers, records.

Each fit is one distributed aggregate and yields a small state table (one row per
column, or per column value for vocabularies). Each transform is a projection with
the state inlined as literals (per-column scalars), or a join (vocabularies), so
``transform`` stays lazy and streams through whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from devicelens import presets
from devicelens.operators.clean import categorical_expr, numeric_expr
from devicelens.operators.joins import MAX_BROADCAST_ROWS
from devicelens.operators.schema import ColumnRoles
from devicelens.sources.workspace import work_table

PID = presets.PACKET_ID
SPREAD = 32


def clean_frame(
    df: DataFrame,
    roles: ColumnRoles,
    keep: tuple[str, ...] = (PID, "device_class"),
    missing_token: str | None = presets.MISSING_TOKEN,
    categorical_mode: str = "full",
) -> DataFrame:
    """Packet id, label, cleaned categoricals (text) and parsed numerics (double).

    ``categorical_mode='full'`` applies blank cleaning, flag coercion and version
    rendering; ``'blank'`` only blank cleaning. Missing categoricals become
    ``missing_token`` unless it is None.
    """
    cats = []
    for c in roles.categorical:
        e = categorical_expr(c) if categorical_mode == "full" else categorical_expr(c, (), None)
        if missing_token is not None:
            e = F.coalesce(e, F.lit(missing_token))
        cats.append(e.alias(c))
    nums = [numeric_expr(df, c).alias(c) for c in roles.numeric]
    return df.select(*[k for k in keep if k in df.columns], *cats, *nums)


def to_long(df: DataFrame, columns: list[str], ids: tuple[str, ...] = ()) -> DataFrame:
    """Unpivot ``columns`` into ``(column_name, value)`` rows (values as text)."""
    return df.select(
        *ids,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                    for c in columns
                ]
            )
        ).alias("_kv"),
    ).select(*ids, "_kv.column_name", "_kv.value")


def to_long_numeric(df: DataFrame, columns: list[str], ids: tuple[str, ...] = ()) -> DataFrame:
    """Unpivot numeric ``columns`` into ``(column_name, value double)``, nulls dropped."""
    return df.select(
        *ids,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
                    for c in columns
                ]
            )
        ).alias("_kv"),
    ).select(*ids, "_kv.column_name", "_kv.value").filter(F.col("value").isNotNull())


# ---------------------------------------------------------------- category caps

def fit_category_caps(
    fit: DataFrame, columns: list[str], top_n: int = presets.TOP_CATEGORIES
) -> DataFrame:
    """The ``top_n`` most frequent values per column: ``(column_name, value, rank, rows)``.

    Values are counted per (column, value) with map-side combine; the per-column
    ``row_number() <= top_n`` filter is planned as a group limit, so each reducer
    keeps only the top rows of each column before the final ranking.
    """
    counts = to_long(fit, columns).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("rows")
    )
    w = Window.partitionBy("column_name").orderBy(F.desc("rows"), F.col("value"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= top_n)
        .select("column_name", "value", "rank", "rows")
    )


def apply_category_caps(
    df: DataFrame, caps_rows: list, columns: list[str], other: str = presets.OTHER_CATEGORY
) -> DataFrame:
    """Values outside a column's kept list become ``other`` (kept lists are tiny literals)."""
    kept: dict[str, list[str]] = {c: [] for c in columns}
    for r in caps_rows:
        kept.setdefault(r["column_name"], []).append(r["value"])
    exprs = {
        c: F.when(F.col(c).isin(kept[c]), F.col(c)).otherwise(F.lit(other)) for c in columns
    }
    return df.withColumns(exprs)


# ---------------------------------------------------------------- imputers, scalers

def exact_medians(long: DataFrame, bucket_rows: int = presets.LOCAL_FIT_ROWS) -> DataFrame:
    """Exact median per ``column_name`` of ``value`` (middle pair averaged).

    Values are counted per (column, value) with map-side combine. A column with more
    than ``bucket_rows`` distinct values is cut into ranges of about that many values
    by approximate quantiles; smaller columns are one range. A running sum over the
    small per-range totals gives every range the number of values below it, and only
    the one or two ranges holding the middle ranks are then scanned value by value,
    one task per range, so no task holds more than a range of a column.
    """
    return medians_of_counts(long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n")), bucket_rows)


def medians_of_counts(counts: DataFrame, bucket_rows: int = presets.LOCAL_FIT_ROWS) -> DataFrame:
    """:func:`exact_medians` of values (one row each per column) that stand ``_n`` times."""
    # Read four times below (sizes, range bounds, range totals, middle ranges).
    counts = work_table(counts, "value-counts")
    sizes = {r["column_name"]: r["count"] for r in counts.groupBy("column_name").count().collect()}
    big = {c: d for c, d in sizes.items() if d > bucket_rows}
    if big:
        buckets = max(-(-d // bucket_rows) for d in big.values())
        probes = [i / buckets for i in range(1, buckets)]
        bounds = (
            counts.filter(F.col("column_name").isin(list(big)))
            .groupBy("column_name")
            .agg(F.percentile_approx("value", probes, max(10000, 8 * buckets)).alias("_bounds"))
        )
        bucketed = counts.join(bounds, "column_name", "left").select(
            "column_name", "value", "_n",
            F.coalesce(F.size(F.filter("_bounds", lambda b: b < F.col("value"))), F.lit(0)).alias("_b"),
        )
    else:
        bucketed = counts.withColumn("_b", F.lit(0))
    below = Window.partitionBy("column_name").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    totals = bucketed.groupBy("column_name", "_b").agg(F.sum("_n").alias("_bn")).select(
        "column_name",
        "_b",
        "_bn",
        F.coalesce(F.sum("_bn").over(below), F.lit(0)).alias("_before"),
        F.sum("_bn").over(Window.partitionBy("column_name")).alias("_m"),
    )
    lo_rank = F.floor((F.col("_m") + 1) / 2)
    hi_rank = F.floor(F.col("_m") / 2) + 1

    def holds(k: Column) -> Column:
        return (F.col("_before") < k) & (k <= F.col("_before") + F.col("_bn"))

    middle = totals.filter(holds(lo_rank) | holds(hi_rank)).select("column_name", "_b", "_before", "_m")
    running = Window.partitionBy("column_name", "_b").orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # At most two middle buckets per column: a size bound set by the schema.
    ranked = bucketed.join(F.broadcast(middle), ["column_name", "_b"]).select(
        "column_name",
        "value",
        "_n",
        (F.col("_before") + F.sum("_n").over(running)).alias("_cum"),
        "_m",
    )

    def covers(k: Column) -> Column:
        return (F.col("_cum") - F.col("_n") < k) & (k <= F.col("_cum"))

    return ranked.groupBy("column_name").agg(
        (
            (F.max(F.when(covers(lo_rank), F.col("value"))) + F.max(F.when(covers(hi_rank), F.col("value"))))
            / 2.0
        ).alias("median")
    )


def bracketed_medians(fit: DataFrame, columns: list[str], points: int = 4000, margin: float = 0.02) -> DataFrame:
    """Exact median per numeric of ``columns`` over present values, in two passes over packed batches.

    The first pass draws every so many-th value in sorted order; their quantiles bracket each median. The second one
    keeps the values inside the bracket and counts those on either side, which stand in as infinities. So only a few
    percent of the cells become rows. Should a bracket miss its median, that column is settled from all its values.
    """
    packed = fit.select(F.array(*[F.col(c).cast("double") for c in columns]).alias("cells"))
    step = max(1, fit.count() // points)

    def present(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        cells = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, len(columns))
        for i, column in enumerate(cells.T):
            yield i, np.sort(column[~np.isnan(column)])

    def table(parts: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        names = np.repeat([i for i, *_ in parts], [len(values) for _, values, _ in parts]).astype(np.int32)
        values, counts = (np.concatenate([part[k] for part in parts]) for k in (1, 2))
        return pa.RecordBatch.from_pydict({"place": names, "value": values.astype(float), "n": counts.astype(np.int64)})

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(batches):
            if batch.num_rows:
                # The first place changes from batch to batch and column to column, so that small batches count in proportion.
                first = np.random.default_rng((number, batch.num_rows)).integers(0, step, len(columns))
                yield table([(i, kept := values[first[i] :: step], np.ones(len(kept))) for i, values in present(batch)])

    schema = "place int, value double, n long"
    ends = packed.mapInArrow(draw, schema).groupBy("place").agg(F.percentile_approx("value", [0.5 - margin, 0.5 + margin], 10000).alias("ends"))
    ends = {r["place"]: r["ends"] for r in ends.collect()}

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for i, values in present(batch) if batch.num_rows else ():
                low, high = ends.get(i, (0.0, 0.0))
                a, b = np.searchsorted(values, low, side="left"), np.searchsorted(values, high, side="right")
                inside, counts = np.unique(values[a:b], return_counts=True)
                parts.append((i, np.concatenate([[-np.inf], inside, [np.inf]]), np.concatenate([[a], counts, [len(values) - b]])))
            if parts:
                yield table(parts)

    names = fit.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, place int")
    counts = packed.mapInArrow(settle, schema).where("n > 0").groupBy("place", "value").agg(F.sum("n").alias("_n"))
    found = work_table(medians_of_counts(counts.join(F.broadcast(names), "place").drop("place")), "medians")
    missed = [r["column_name"] for r in found.where((F.abs("median") == float("inf")) | F.isnan("median")).collect()]
    if missed:
        found = found.where(~F.col("column_name").isin(missed)).unionByName(exact_medians(to_long_numeric(fit, missed)))
    return found


def fit_medians(fit: DataFrame, columns: list[str]) -> DataFrame:
    """Exact median per numeric over present values; 0 and a flag when all are missing."""
    med = bracketed_medians(fit, columns)
    names = fit.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(med, "column_name", "left").select(
        "column_name",
        F.coalesce(F.col("median"), F.lit(0.0)).alias("median"),
        F.col("median").isNull().alias("all_missing"),
    )


def fit_approx_medians(
    fit: DataFrame, columns: list[str], accuracy: int = 10000
) -> DataFrame:
    """Approximate median per numeric from mergeable quantile sketches (rank error ~ 1/accuracy)."""
    long = to_long_numeric(fit, columns)
    med = long.groupBy("column_name").agg(
        F.percentile_approx("value", 0.5, accuracy).alias("median")
    )
    names = fit.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(med, "column_name", "left").select(
        "column_name",
        F.coalesce(F.col("median"), F.lit(0.0)).alias("median"),
        F.col("median").isNull().alias("all_missing"),
    )


def present_stats(fit: DataFrame, columns: list[str]) -> DataFrame:
    """Per numeric, over present values: count, mean and population variance; plus all rows.

    Computed on the long form, so map tasks emit one partial row per column and the
    plan stays small however many columns there are.
    """
    long = to_long_numeric(fit, columns)
    stats = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("present"),
        F.avg("value").alias("mean_p"),
        F.var_pop("value").alias("var_p"),
        F.min("value").alias("min_p"),
        F.max("value").alias("max_p"),
    )
    names = fit.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    rows = fit.select(F.count(F.lit(1))).scalar()
    return names.join(stats, "column_name", "left").select(
        "column_name",
        F.coalesce(F.col("present"), F.lit(0)).cast("long").alias("present"),
        "mean_p",
        "var_p",
        "min_p",
        "max_p",
        rows.alias("rows"),
    )


def fit_means(fit: DataFrame, columns: list[str]) -> DataFrame:
    """Mean and count of present values per numeric (0 when a column has none)."""
    return present_stats(fit, columns).select(
        "column_name", F.coalesce(F.col("mean_p"), F.lit(0.0)).alias("mean"), "present"
    )


def fit_filled_scale(
    fit: DataFrame, columns: list[str], fill: dict, floor: float | None = None
) -> DataFrame:
    """Mean and population std of each numeric after filling missing cells with ``fill``.

    Uses the parallel-variance identity: n - m filled copies of f added to m present
    values with mean mu_p and M2_p give mean (m mu_p + k f) / n and
    M2 = M2_p + m k / n (mu_p - f)^2, so no filled copy is materialised.
    """
    stats = present_stats(fit, columns)
    fills = fit.sparkSession.createDataFrame(
        [(c, float(fill.get(c, 0.0))) for c in columns], "column_name string, f double"
    )
    m, n = F.col("present").cast("double"), F.col("rows").cast("double")
    k = n - m
    mu_p = F.coalesce(F.col("mean_p"), F.lit(0.0))
    m2_p = F.coalesce(F.col("var_p"), F.lit(0.0)) * m
    mean = F.when(n > 0, (m * mu_p + k * F.col("f")) / n).otherwise(F.lit(0.0))
    m2 = m2_p + F.when(n > 0, m * k / n * F.pow(mu_p - F.col("f"), 2)).otherwise(F.lit(0.0))
    # Rounding would give a constant column a tiny deviation, so constancy is told by its extremes.
    constant = (F.col("min_p") == F.col("max_p")) & ((k == 0) | (F.col("min_p") == F.col("f")))
    std = F.when((n > 0) & ~F.coalesce(constant, F.lit(True)), F.sqrt(m2 / n)).otherwise(F.lit(0.0))
    if floor is None:
        std = F.when(std == 0, F.lit(1.0)).otherwise(std)
    else:
        std = F.greatest(std, F.lit(floor))
    return stats.join(F.broadcast(fills), "column_name").select(
        "column_name", mean.alias("mean"), std.alias("std")
    )


def _columns_to_rows(one_row: DataFrame, columns, fields) -> DataFrame:
    """Turn a one-row wide aggregate into one row per column (a stack, no shuffle)."""
    structs = []
    for i, c in enumerate(columns):
        parts = [F.lit(c).alias("column_name")]
        for name, pattern, dtype, default in fields:
            v = F.col(pattern.format(i)).cast(dtype)
            if default is not None:
                v = F.coalesce(v, F.lit(default).cast(dtype))
            parts.append(v.alias(name))
        structs.append(F.struct(*parts))
    return one_row.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def fill_values(df: DataFrame, values: dict[str, float]) -> DataFrame:
    """Missing numeric cells take the fitted per-column value."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(float(v))) for c, v in values.items()})


def fit_standard_scale(filled: DataFrame, columns: list[str], floor: float | None = None) -> DataFrame:
    """Mean and population std per numeric; std 0 -> 1, or floored at ``floor``."""
    row = filled.agg(
        *[F.avg(c).alias(f"m_{i}") for i, c in enumerate(columns)],
        *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(columns)],
    )
    stats = _columns_to_rows(
        row, columns, [("mean", "m_{}", "double", 0.0), ("std", "s_{}", "double", 0.0)]
    )
    if floor is None:
        std = F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std"))
    else:
        std = F.greatest(F.col("std"), F.lit(floor))
    return stats.select("column_name", "mean", std.alias("std"))


def apply_scale(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    return df.withColumns(
        {c: (F.col(c) - F.lit(m)) / F.lit(s) for c, (m, s) in stats.items()}
    )


# ---------------------------------------------------------------- vocabularies

def vocabulary(fit: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct ``(column_name, value)`` pairs over the given rows."""
    return to_long(fit, columns).distinct()


def fit_ordinal_codes(fit: DataFrame, columns: list[str]) -> DataFrame:
    """Codes 0..K-1 per column in code-point order: ``(column_name, value, code, cardinality)``.

    The vocabulary is dealt out by value ranges; a value's code is the number of values
    in earlier ranges of its column plus its place in its own, so no task ranks a whole column.
    """
    ranges = vocabulary(fit, columns).repartitionByRange("column_name", "value")
    ranges = work_table(ranges.withColumn("_range", F.spark_partition_id()), "vocabulary")
    column = Window.partitionBy("column_name")
    sizes = ranges.groupBy("column_name", "_range").agg(F.count(F.lit(1)).alias("_n"))
    sizes = sizes.select(
        "column_name",
        "_range",
        (F.sum("_n").over(column.orderBy("_range")) - F.col("_n")).alias("_before"),
        F.sum("_n").over(column).cast("int").alias("cardinality"),
    )
    place = F.row_number().over(Window.partitionBy("column_name", "_range").orderBy("value"))
    return ranges.join(sizes, ["column_name", "_range"]).select(
        "column_name", "value", (F.col("_before") + place - 1).cast("int").alias("code"), "cardinality"
    )


def category_cardinalities(fit: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct values per column with missing counted as a value, and without it."""
    long = to_long(fit, columns)
    per_col = long.groupBy("column_name").agg(
        F.count_distinct("value").alias("without_missing"),
        F.max(F.col("value").isNull().cast("int")).alias("_has_missing"),
    )
    names = fit.sparkSession.createDataFrame(
        [(c, i) for i, c in enumerate(columns)], "column_name string, position int"
    )
    return names.join(per_col, "column_name", "left").select(
        "column_name",
        "position",
        (F.coalesce(F.col("without_missing"), F.lit(0)) + F.coalesce(F.col("_has_missing"), F.lit(0)))
        .cast("long")
        .alias("with_missing"),
        F.coalesce(F.col("without_missing"), F.lit(0)).cast("long").alias("without_missing"),
    )


def look_up(cells: DataFrame, table: DataFrame, id_col: str = PID, max_broadcast: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``cells`` (``id_col``, ``column_name``, ``value``) with what ``table`` holds for their column and value, or null.

    A table of at most ``max_broadcast`` values is broadcast. A larger one is copied ``SPREAD`` times, and each cell
    goes to one copy by its row, so that a value that nearly every row holds is spread over as many tasks.
    """
    if table.limit(max_broadcast + 1).count() <= max_broadcast:
        return cells.join(F.broadcast(table), ["column_name", "value"], "left")
    copies = table.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    cells = cells.withColumn("_copy", F.pmod(F.hash(id_col), F.lit(SPREAD)))
    return cells.join(copies, ["column_name", "value", "_copy"], "left").drop("_copy")


def _code_lookup(vocabularies: list[list[tuple[str, int]]]):
    """Column function: texts, one per vocabulary, to the array of their codes (null if unknown)."""
    values = [pa.array([v for v, _ in known], pa.string()) for known in vocabularies]
    codes = [np.array([code for _, code in known] + [0], np.int64) for known in vocabularies]

    @F.arrow_udf("array<bigint>")
    def look_up_codes(*columns: pa.Array) -> pa.Array:
        out = np.zeros((len(columns[0]), len(columns)), np.int64)
        missing = np.ones(out.shape, bool)
        for i, column in enumerate(columns):
            distinct = column.dictionary_encode()
            place = pc.fill_null(pc.index_in(distinct.dictionary, values[i]), -1).to_numpy(zero_copy_only=False)
            row = pc.fill_null(distinct.indices, -1).to_numpy(zero_copy_only=False)
            place = np.append(place, -1)[row]
            out[:, i], missing[:, i] = codes[i][place], place < 0
        offsets = np.arange(len(out) + 1, dtype=np.int32) * len(columns)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(out.ravel(), pa.int64(), mask=missing.ravel()))

    return look_up_codes


def encode_codes(
    df: DataFrame, codes: DataFrame, columns: list[str], id_col: str = PID,
    max_broadcast: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """``df`` with ``codes``: each row's category codes in ``columns`` order, null where the vocabulary lacks the value.

    Vocabularies of together at most ``max_broadcast`` values go to every task, so rows stay where they are and the
    lookup also runs on a stream. If they are larger, the largest are looked up cell by cell and joined back by row id.
    """
    # Long values count as several, so that the bound also holds for their bytes.
    size = F.sum(F.ceil((F.coalesce(F.octet_length("value"), F.lit(0)) + 1) / 64))
    sizes = {r["column_name"]: r["size"] for r in codes.groupBy("column_name").agg(size.alias("size")).collect()}
    small, room = [], max_broadcast
    for c in sorted(columns, key=lambda c: sizes.get(c, 0)):
        room -= sizes.get(c, 0)
        if room >= 0:
            small.append(c)
    small, large = [c for c in columns if c in small], [c for c in columns if c not in small]
    known: dict[str, list] = {c: [] for c in small}
    for r in codes.filter(F.col("column_name").isin(small)).select("column_name", "value", "code").collect():
        known[r["column_name"]].append((r["value"], r["code"]))
    found = {c: F.col("_small")[i] for i, c in enumerate(small)}
    rows = df.withColumn("_small", _code_lookup([known[c] for c in small])(*[F.col(c).cast("string") for c in small])) if small else df
    if large:
        cells = look_up(to_long(df, large, (id_col,)), codes.select("column_name", "value", "code"), id_col, 0)
        per_row = cells.groupBy(F.col(id_col).alias("_id")).agg(
            *[F.max(F.when(F.col("column_name") == c, F.col("code").cast("long"))).alias(f"_large_{i}") for i, c in enumerate(large)]
        )
        rows = rows.join(per_row, F.col(id_col) == F.col("_id"), "left")
        found |= {c: F.col(f"_large_{i}") for i, c in enumerate(large)}
    return rows.select(*[F.col(c) for c in df.columns], F.array(*[found[c] for c in columns]).alias("codes"))


def token_offsets(cardinalities: list[int], special_tokens: int = 0) -> list[int]:
    """Global id offset of each position: running sum of earlier cardinalities."""
    out, run = [], special_tokens
    for k in cardinalities:
        out.append(run)
        run += k
    return out


def token_ids_expr(codes: Column, offsets: list[int]) -> Column:
    """Global token ids: code at each position plus that position's offset."""
    return F.zip_with(codes, F.array(*[F.lit(o).cast("long") for o in offsets]), lambda a, b: a + b)


def mask_ids_expr(mask: Column) -> Column:
    """Mask ids: 2 * position + mask bit."""
    return F.transform(mask, lambda m, i: (2 * i + m).cast("long"))
