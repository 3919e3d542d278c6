"""How numeric features relate to each other and how they drift over time."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devicelens.operators.binning import bin_summary
from devicelens.operators.clean import numeric_expr
from devicelens.operators.features import present_stats
from devicelens.operators.labels import distinct_packets
from devicelens.sources.workspace import ship_package, work_table

#: A bin's least share, so that an empty one doesn't make the drift infinite.
MIN_SHARE = 0.0001
RECENT = timedelta(days=7)
SUMS = ("n", "a", "b", "aa", "bb", "ab")
EXTREMES = ("low_a", "high_a", "low_b", "high_b")


def _pair_sums(x: np.ndarray) -> dict[str, np.ndarray]:
    """Per pair of columns, over rows with both values: count, sums, squares, product and extremes."""
    there = ~np.isnan(x)
    filled, seen = np.where(there, x, 0.0), there.astype(np.float64)
    low = np.stack([np.where(there[:, b, None] & there, x, np.inf).min(axis=0) for b in range(x.shape[1])], axis=1)
    high = np.stack([np.where(there[:, b, None] & there, x, -np.inf).max(axis=0) for b in range(x.shape[1])], axis=1)
    total, squares = filled.T @ seen, (filled * filled).T @ seen
    return {
        "n": seen.T @ seen, "a": total, "b": total.T, "aa": squares, "bb": squares.T, "ab": filled.T @ filled,
        "low_a": low, "high_a": high, "low_b": low.T, "high_b": high.T,
    }


def pairwise_correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every pair of double ``columns`` over the rows that hold both values.

    Returns ``feature_a`` before ``feature_b`` by code point, ``packets`` and ``correlation``, which is null with fewer
    than two rows or if either feature is constant in them. Infinite values and NaN count as missing. Each task adds up
    its rows as matrix products and emits one row per pair; values are taken from their column's mean first, so that
    large offsets don't cost precision.
    """
    ship_package(df.sparkSession)
    columns = sorted(columns)
    first, second = np.triu_indices(len(columns), 1)
    finite = df.select([F.when(F.abs(c) < float("inf"), F.col(c)).alias(c) for c in columns])
    middle = {r["column_name"]: r["mean_p"] or 0.0 for r in present_stats(finite, columns).collect()} if columns else {}
    centres = np.array([middle[c] for c in columns])

    def add_up(batches):
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                x = np.column_stack([c.cast(pa.float64()).to_numpy(zero_copy_only=False) for c in part.columns]) - centres
                for name, found in _pair_sums(x).items():
                    join = np.minimum if name.startswith("low") else np.maximum if name.startswith("high") else np.add
                    total[name] = join(total[name], found) if name in total else found
        if total:
            values = [pa.array(total[c][first, second]) for c in (*SUMS, *EXTREMES)]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(first))), *values], ["pair", *SUMS, *EXTREMES])

    sums = finite.mapInArrow(add_up, "pair long, " + ", ".join(f"{c} double" for c in (*SUMS, *EXTREMES)))
    sums = sums.groupBy("pair").agg(
        *[F.sum(c).alias(c) for c in SUMS],
        *[(F.min if c.startswith("low") else F.max)(c).alias(c) for c in EXTREMES],
    )
    pairs = [(i, columns[a], columns[b]) for i, (a, b) in enumerate(zip(first.tolist(), second.tolist(), strict=True))]
    names = df.sparkSession.createDataFrame(pairs, "pair long, feature_a string, feature_b string")
    n = F.col("n")
    spread = F.sqrt(F.col("aa") - F.col("a") ** 2 / n) * F.sqrt(F.col("bb") - F.col("b") ** 2 / n)
    varies = (n >= 2) & (F.col("low_a") < F.col("high_a")) & (F.col("low_b") < F.col("high_b")) & (spread > 0)
    correlation = F.when(varies, (F.col("ab") - F.col("a") * F.col("b") / n) / F.when(varies, spread))
    return names.join(sums, "pair", "left").select(
        "feature_a",
        "feature_b",
        F.coalesce(n, F.lit(0)).cast("long").alias("packets"),
        # Rounding may carry it a little beyond 1.
        F.when(correlation.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))).alias("correlation"),
    )


def feature_drift(packets: DataFrame, feature_bins: DataFrame, time_col: str = "frame_time", recent: timedelta = RECENT) -> DataFrame:
    """Population stability index of each binned feature: the latest ``recent`` stretch against all earlier packets.

    Returns ``feature``, ``drift``, ``baseline_missing`` and ``recent_missing``. Features without valid edges are left
    out; values beyond the edges count in the nearest bin, missing ones in a bin of their own. What a period without
    packets would give is null. Packets without a time belong to the baseline.
    """
    valid = bin_summary(feature_bins).filter("valid").select("feature")
    edges = {r["feature"]: r["edges"] for r in feature_bins.join(valid, "feature", "left_semi").collect() if r["feature"] in packets.columns}
    latest = packets.agg(F.max(time_col)).first()[0]
    is_recent = F.coalesce(F.col(time_col) > F.lit(latest - recent), F.lit(False)) if latest else F.lit(False)
    rows = distinct_packets(packets)

    def bin_of(feature: str):
        value = numeric_expr(rows, feature)
        inner = F.array(*[F.lit(float(e)) for e in edges[feature][1:-1]]).cast("array<double>")
        return F.when(value.isNotNull(), F.size(F.filter(inner, lambda e: e < value))).otherwise(-1)

    bins = F.array(*[F.struct(F.lit(c).alias("feature"), bin_of(c).alias("bin")) for c in edges]).cast("array<struct<feature:string,bin:int>>")
    counts = rows.select(is_recent.alias("recent"), F.explode(bins).alias("_b")).groupBy("_b.feature", "_b.bin").agg(
        F.count_if(~F.col("recent")).alias("b"), F.count_if("recent").alias("r")
    )
    counts = work_table(counts, "bin-counts")  # one row per bin
    totals = counts.groupBy("feature").agg(F.sum("b").alias("all_b"), F.sum("r").alias("all_r"))
    share = {k: F.when(F.col(f"all_{k}") > 0, F.col(k) / F.col(f"all_{k}")) for k in "br"}
    shares = counts.join(totals, "feature").select("feature", "bin", "all_b", "all_r", *[v.alias(k) for k, v in share.items()])
    b, r = (F.when(F.col(k).isNotNull(), F.greatest(F.col(k), F.lit(MIN_SHARE))) for k in "br")

    def missing(k: str):
        return F.when(F.max(f"all_{k}") > 0, F.coalesce(F.max(F.when(F.col("bin") == -1, F.col(k))), F.lit(0.0)))

    return shares.groupBy("feature").agg(
        F.sum((r - b) * F.log(r / b)).alias("drift"),
        missing("b").alias("baseline_missing"),
        missing("r").alias("recent_missing"),
    )
