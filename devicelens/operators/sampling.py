"""Reproducible sampling and splitting with exact per-group quotas.

A plain ``row_number()`` window per device or class sends a whole group to one task;
with one device holding a third of all rows that task would hold a third of the data.
Instead rows are ordered by a seeded 52-bit hash and cut into hash-prefix buckets:

1. count rows per (group, bucket) - a small table, pre-aggregated map-side;
2. prefix-sum those counts per group to get each bucket's offset;
3. rank rows only within their (group, bucket) and add the offset.

The result is the exact global rank of each row within its group by (hash, id),
while no task sees more than one bucket of one group. The draws depend only on
(seed, tag, row id), never on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from devicelens import presets
from devicelens.functions.hashing import seeded_hash, seeded_uniform
from devicelens.operators.joins import small_table
from devicelens.sources.workspace import work_table

# 2^10 buckets: a group of N rows is ranked in tasks of about N / 1024 rows.
BUCKET_BITS = 10


def rank_within_groups(
    df: DataFrame,
    group_cols: list[str],
    id_col: str,
    seed: int,
    tag: str,
    rank_col: str = "_rank",
) -> DataFrame:
    """Add the exact 1-based rank of each row within its group, ordered by a seeded hash."""
    h = seeded_hash(seed, tag, id_col)
    keyed = df.withColumn("_h", h).withColumn(
        "_bucket", F.shiftright(F.col("_h"), 52 - BUCKET_BITS)
    )
    buckets = keyed.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = buckets.select(
        *group_cols,
        "_bucket",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy(*group_cols)
                .orderBy("_bucket")
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    joined = keyed.join(offsets, [*group_cols, "_bucket"], "inner")
    w = Window.partitionBy(*group_cols, "_bucket").orderBy("_h", id_col)
    return joined.withColumn(
        rank_col, F.col("_offset") + F.row_number().over(w)
    ).drop("_h", "_bucket", "_offset")


def stratified_split(
    rows: DataFrame,
    class_col: str,
    id_col: str = presets.PACKET_ID,
    train_percent: int = presets.STRATIFIED_TRAIN_PERCENT,
    seed: int = presets.SEED,
) -> DataFrame:
    """Exact per-class split: train = floor((p*n + 50)/100), val = half the rest, test the remainder.

    Only ids and classes are ranked. They give the last place of each class's train and val rows, by which the whole rows
    are then split where they are. If copies of an id lie on both sides of such a place, whole rows are ranked.
    """
    keys = work_table(rows.select(class_col, id_col), "split-keys")
    sizes = small_table(keys.groupBy(class_col).agg(F.count(F.lit(1)).alias("_class_n")), "class-sizes")
    n = F.col("_class_n")
    n_train = F.floor((F.lit(train_percent) * n + 50) / 100)
    n_val = F.floor((n - n_train) / 2)
    in_train, in_val = F.col("_rank") <= n_train, F.col("_rank") <= n_train + n_val

    def ranked(df: DataFrame) -> DataFrame:
        return rank_within_groups(df, [class_col], id_col, seed, "split").join(sizes, class_col, "inner")

    place = F.struct(seeded_hash(seed, "split", id_col).alias("h"), F.col(id_col).alias("id"))
    ends = ranked(keys).withColumn("_place", place).groupBy(class_col).agg(
        F.max(F.when(in_train, F.col("_place"))).alias("_train_end"),
        F.min(F.when(~in_train, F.col("_place"))).alias("_train_next"),
        F.max(F.when(in_val, F.col("_place"))).alias("_val_end"),
        F.min(F.when(~in_val, F.col("_place"))).alias("_val_next"),
    )
    ends = small_table(ends, "split-ends")
    if ends.filter("_train_end = _train_next or _val_end = _val_next").isEmpty():
        placed = rows.withColumn("_place", place).join(ends, class_col, "inner")
        in_train, in_val = F.col("_place") <= F.col("_train_end"), F.col("_place") <= F.col("_val_end")
    else:
        placed = ranked(rows)
    split = F.when(in_train, "train").when(in_val, "val").otherwise("test")
    return placed.withColumn("split", split).select(*[c for c in placed.columns if c in rows.columns], "split")


def random_split(
    rows: DataFrame,
    id_col: str = presets.PACKET_ID,
    probabilities=presets.RANDOM_SPLIT_PROBABILITIES,
    seed: int = presets.SEED,
) -> DataFrame:
    """Independent draw per row against cumulative thresholds (no shuffle)."""
    u = seeded_uniform(seed, "split", id_col)
    expr = None
    cum = 0.0
    for i, (name, p) in enumerate(probabilities):
        cum += p
        if i == len(probabilities) - 1:
            expr = expr.otherwise(name) if expr is not None else F.lit(name)
        elif expr is None:
            expr = F.when(u < cum, name)
        else:
            expr = expr.when(u < cum, name)
    return rows.withColumn("split", expr)


def tag_rows(df: DataFrame, tag: str, column: str = "split") -> DataFrame:
    """Constant tag column, for stacking splits with a union."""
    return df.withColumn(column, F.lit(tag))


def split_totals(rows: DataFrame, class_col: str, split_col: str = "split") -> DataFrame:
    """``rows``, ``classes`` and ``percentage`` per split and class, per split, per class and overall (null: all of them).

    The rows are counted once; the totals are grouping sets over the few counts. Splits and classes aren't null.
    """
    counts = rows.groupBy(split_col, class_col).agg(F.count(F.lit(1)).alias("_n"), F.first(class_col).alias("_class"))
    totals = counts.cube(split_col, class_col).agg(F.sum("_n").alias("rows"), F.count_distinct("_class").alias("classes"))
    return totals.withColumn("percentage", 100.0 * F.col("rows") / F.max("rows").over(Window.partitionBy()))
