"""Supervised bin edges, edge validation, piecewise-linear and Fourier encodings.

Bin fitting reduces all rows in Spark to a per-feature histogram of
``(feature, value, label) -> count`` (or count / sum / sum of squares of a numeric
target), then grows one small best-first tree per feature. A task sees the distinct
values of one feature, or of one part of it if they are too many, never raw rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from devicelens import presets
from devicelens.operators.features import to_long_numeric
from devicelens.sources.workspace import ship_package, work_table

_EDGES_SCHEMA = "feature string, edges array<double>, bins int"


def _gini_gain(left: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Count-weighted Gini decrease per candidate: sum l^2/NL + sum r^2/NR - sum n^2/N.

    ``left`` holds the cumulative class counts up to and including each candidate
    value (one row per candidate), ``total`` the class counts of the whole leaf.
    """
    right = total - left
    nl = left.sum(axis=1)
    nr = right.sum(axis=1)
    n = total.sum()
    return (left**2).sum(axis=1) / nl + (right**2).sum(axis=1) / nr - (total**2).sum() / n


def _variance_gain(left: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Squared-error decrease per candidate over columns (count, sum y): S_L^2/N_L + S_R^2/N_R - S^2/N."""
    nl, sl = left[:, 0], left[:, 1]
    nr, sr = total[0] - nl, total[1] - sl
    return sl**2 / nl + sr**2 / nr - total[1] ** 2 / total[0]


def _right_rows(left: np.ndarray, total: np.ndarray, kind: str) -> np.ndarray:
    """Rows right of each candidate; a candidate with none there is the leaf's last value."""
    if kind == "gini":
        return total.sum() - left.sum(axis=1)
    return total[0] - left[:, 0]


_GAINS = {"gini": _gini_gain, "variance": _variance_gain}


# Of a range [a, b) of rows sorted by value: the largest decrease and the first row right of that split, or -1.
Splitter = Callable[[int, int], tuple[float, int]]


def _class_splitter(values: np.ndarray, labels: np.ndarray, n: np.ndarray) -> Splitter:
    """Best Gini split over rows ``(value, label, n)``; the first maximum wins, i.e. the lowest threshold on ties.

    The sums of squared class counts are carried from row to row, so memory doesn't grow with the number of classes.
    """

    def split(a: int, b: int) -> tuple[float, int]:
        ends = np.flatnonzero(values[a : b - 1] != values[a + 1 : b])
        if not len(ends):
            return 0.0, -1
        order = np.argsort(labels[a:b], kind="stable")
        label, count = labels[a:b][order], n[a:b][order]
        total = np.bincount(label, count).astype(np.int64)
        after = np.cumsum(count) - (np.cumsum(total) - total)[label]  # the class's rows up to this one
        squares, crossed = np.empty(b - a, np.int64), np.empty(b - a, np.int64)
        squares[order] = after**2 - (after - count) ** 2
        crossed[order] = total[label] * count
        left, crossed, rows = (np.cumsum(x)[ends].astype(float) for x in (squares, crossed, n[a:b]))
        whole, all_rows = float((total**2).sum()), float(total.sum())
        gain = left / rows + (whole - 2 * crossed + left) / (all_rows - rows) - whole / all_rows
        i = int(np.argmax(gain))
        return float(gain[i]), a + int(ends[i]) + 1

    return split


def _number_splitter(stats: np.ndarray) -> Splitter:
    """Best squared-error split over rows ``(count, sum of the target)``, one per distinct value."""

    def split(a: int, b: int) -> tuple[float, int]:
        if b - a < 2:
            return 0.0, -1
        gain = _variance_gain(np.cumsum(stats[a:b], axis=0)[:-1], stats[a:b].sum(axis=0))
        i = int(np.argmax(gain))
        return float(gain[i]), a + i + 1

    return split


def grow_steps(values: np.ndarray, n_bins: int, eps: float, splitter: Splitter) -> list[tuple[float, float]]:
    """Decrease and threshold of each split, in order of best-first growth to at most ``n_bins`` leaves.

    Each step splits the leaf whose best split has the largest decrease (lowest threshold on ties); growth stops
    when no split decreases impurity by more than ``eps``.
    """
    leaves: list[tuple[float, float, int, int, int]] = []  # (decrease, -threshold, start, split, stop)

    def evaluate(a: int, b: int) -> None:
        gain, s = splitter(a, b)
        if s >= 0 and gain > eps:
            leaves.append((gain, -(values[s - 1] + values[s]) / 2.0, a, s, b))

    evaluate(0, len(values))
    steps = []
    while leaves and len(steps) < n_bins - 1:
        best = max(leaves)
        leaves.remove(best)
        gain, cut, a, s, b = best
        steps.append((gain, -cut))
        evaluate(a, s)
        evaluate(s, b)
    return steps


def class_histogram(fit: DataFrame, columns: list[str], label_col: str) -> DataFrame:
    """``(feature, value, label, n)``: how many rows of a class hold a value. Each batch is counted before its cells become rows."""
    cells = F.array(*[F.col(c).cast("double") for c in columns]).alias("cells")
    packed = fit.select(F.col(label_col).cast("string").alias("label"), cells).filter("label is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            classes = batch.column(0).dictionary_encode()
            label = classes.indices.to_numpy()
            flat = batch.column(1).flatten()
            present = flat.is_valid().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            values = flat.to_numpy(zero_copy_only=False).reshape(present.shape)
            for place in range(len(columns)):
                value, of = values[present[:, place], place], label[present[:, place]]
                order = np.lexsort((of, value))
                value, of = value[order], of[order]
                starts = np.flatnonzero(np.append(True, (value[1:] != value[:-1]) | (of[1:] != of[:-1]))[: len(value)])
                n = np.diff(np.append(starts, len(value)))
                found = {"place": np.full(len(n), place, np.int32), "value": value[starts], "label": classes.dictionary.take(pa.array(of[starts])), "n": n}
                yield pa.RecordBatch.from_pydict(found)

    counts = packed.mapInArrow(count, "place int, value double, label string, n long").groupBy("place", "value", "label").agg(F.sum("n").alias("n"))
    return counts.select(F.element_at(F.array(*map(F.lit, columns)), F.col("place") + 1).alias("feature"), "value", "label", "n")


def fit_class_bins(
    fit: DataFrame,
    columns: list[str],
    label_col: str,
    n_bins: int = presets.N_BINS,
    local_rows: int = presets.LOCAL_BIN_ROWS,
) -> DataFrame:
    """Per numeric: edges of a Gini tree of at most ``n_bins`` leaves (missing ignored).

    Features with at most ``local_rows`` pairs of value and class are fitted in one task each; larger
    ones are first split over many tasks (see :func:`_fit_edges`), which gives the same edges.
    """
    if n_bins < 2:
        raise ValueError("n_bins must be at least 2")
    hist = work_table(class_histogram(fit, columns, label_col), "bin-histogram")

    def vectors(rows: DataFrame) -> tuple[DataFrame, int]:
        classes = [r[0] for r in hist.select("label").distinct().orderBy("label").collect()]
        counts = [F.sum(F.when(F.col("label") == k, F.col("n")).otherwise(0)).cast("double") for k in classes]
        return rows.groupBy("feature", "value").agg(F.array(*counts).alias("w")), len(classes)

    return _with_all_features(fit, columns, _fit_edges(hist, F.col("n"), vectors, "gini", n_bins, local_rows))


def fit_regression_bins(
    fit: DataFrame,
    columns: list[str],
    target_col: str,
    n_bins: int = presets.N_BINS,
    local_rows: int = presets.LOCAL_BIN_ROWS,
) -> DataFrame:
    """Per numeric: edges of a squared-error tree on ``target_col`` (missing ignored)."""
    if n_bins < 2:
        raise ValueError("n_bins must be at least 2")
    hist = (
        to_long_numeric(fit.select(target_col, *columns), columns, (target_col,))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(target_col).alias("s"))
        .select(F.col("column_name").alias("feature"), "value", "n", F.col("s").cast("double").alias("s"))
    )
    hist = work_table(hist, "bin-histogram")

    def vectors(rows: DataFrame) -> tuple[DataFrame, int]:
        return rows.select("feature", "value", F.array(F.col("n").cast("double"), "s").alias("w")), 2

    mass = F.col("n") + F.abs("s")
    return _with_all_features(fit, columns, _fit_edges(hist, mass, vectors, "variance", n_bins, local_rows))


# ---------------------------------------------------------------- distributed trees

_LEAF_SCHEMA = "feature string, leaf int, lo double, hi double"
_BUCKET_BEST_SCHEMA = (
    "feature string, leaf int, bucket int, first_value double, gain double, "
    "v_left double, v_next double, left_rows long"
)


def _bucket_best(width: int, kind: str):
    """Best candidate of one value bucket of one leaf, from the bucket's rows and offsets.

    ``off`` holds the summed stats of all lower buckets of the leaf and ``tot`` the
    leaf's total, so ``off + cumsum`` is the exact left side of every candidate.
    """
    gain_of = _GAINS[kind]

    def best(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("value")
        values = pdf["value"].to_numpy(dtype=float)
        w = np.stack(pdf["w"].to_numpy()).astype(float).reshape(len(pdf), width)
        off = np.asarray(pdf["off"].iloc[0], dtype=float)
        tot = np.asarray(pdf["tot"].iloc[0], dtype=float)
        left = off + np.cumsum(w, axis=0)
        ok = _right_rows(left, tot, kind) > 0
        out = {
            "feature": pdf["feature"].iloc[0],
            "leaf": int(pdf["leaf"].iloc[0]),
            "bucket": int(pdf["bucket"].iloc[0]),
            "first_value": values[0],
            "gain": None,
            "v_left": None,
            "v_next": None,
            "left_rows": None,
        }
        if ok.any():
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = np.where(ok, gain_of(left, tot), -np.inf)
            i = int(np.argmax(gain))
            out.update(
                gain=float(gain[i]),
                v_left=values[i],
                v_next=values[i + 1] if i + 1 < len(values) else None,
                left_rows=int(pdf["row_off"].iloc[0]) + i + 1,
            )
        return pd.DataFrame([out])

    return best


def _evaluate_leaves(vec: DataFrame, leaves: list[tuple], width: int, kind: str, bucket_rows: int) -> dict:
    """Best split of every listed leaf, ``(feature, leaf, lo, hi, d)`` with values in (lo, hi].

    Each leaf's values are cut into buckets of about ``bucket_rows`` distinct values by
    approximate quantiles; per-bucket totals (one small row per bucket) give exact
    offsets through a window over the buckets of a leaf, and each bucket is then
    scanned in its own task. Returns ``{(feature, leaf): (gain, v_left, v_right, left_rows)}``.
    """
    spark = vec.sparkSession
    n_buckets = max(1, max(-(-4 * d // (3 * bucket_rows)) for *_, d in leaves))
    accuracy = max(10000, 8 * n_buckets)
    leaf_df = spark.createDataFrame([lf[:4] for lf in leaves], _LEAF_SCHEMA)
    rows = vec.join(
        F.broadcast(leaf_df),
        (vec["feature"] == leaf_df["feature"]) & (vec["value"] > leaf_df["lo"]) & (vec["value"] <= leaf_df["hi"]),
    ).select(vec["feature"], "leaf", "value", "w")
    probes = [i / n_buckets for i in range(1, n_buckets)]
    if probes:
        bounds = rows.groupBy("feature", "leaf").agg(
            F.percentile_approx("value", probes, accuracy).alias("bounds")
        )
        bucketed = rows.join(bounds, ["feature", "leaf"]).select(
            "feature", "leaf", "value", "w",
            F.size(F.filter("bounds", lambda b: b < F.col("value"))).alias("bucket"),
        )
    else:
        bucketed = rows.withColumn("bucket", F.lit(0))
    totals = bucketed.groupBy("feature", "leaf", "bucket").agg(
        F.count(F.lit(1)).alias("cnt"),
        *[F.sum(F.col("w")[i]).alias(f"t{i}") for i in range(width)],
    )
    below = Window.partitionBy("feature", "leaf").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("feature", "leaf")
    offsets = totals.select(
        "feature", "leaf", "bucket",
        F.coalesce(F.sum("cnt").over(below), F.lit(0)).alias("row_off"),
        F.array(*[F.coalesce(F.sum(f"t{i}").over(below), F.lit(0.0)) for i in range(width)]).alias("off"),
        F.array(*[F.sum(f"t{i}").over(whole) for i in range(width)]).alias("tot"),
    )
    per_bucket = (
        bucketed.join(offsets, ["feature", "leaf", "bucket"])
        .groupBy("feature", "leaf", "bucket")
        .applyInPandas(_bucket_best(width, kind), _BUCKET_BEST_SCHEMA)
    )
    following = Window.partitionBy("feature", "leaf").orderBy("bucket")
    candidates = per_bucket.select(
        "feature", "leaf", "gain", "v_left", "left_rows",
        F.coalesce("v_next", F.lead("first_value").over(following)).alias("v_right"),
    ).filter(F.col("gain").isNotNull())
    best = candidates.groupBy("feature", "leaf").agg(
        F.max(F.struct(F.col("gain"), (-F.col("v_left")).alias("neg_left"), "v_left", "v_right", "left_rows")).alias("b")
    )
    return {
        (r["feature"], r["leaf"]): (r["b"]["gain"], r["b"]["v_left"], r["b"]["v_right"], r["b"]["left_rows"])
        for r in best.collect()
    }


def _grow_locally(hist: DataFrame, leaves: list[tuple], n_bins: int, eps: dict[str, float]) -> dict:
    """The steps (see :func:`grow_steps`) of every listed leaf ``(feature, leaf, lo, hi)``, one task each."""
    ship_package(hist.sparkSession)
    limits = [eps[f] for f, *_ in leaves]
    places = [(i, f, lo, hi) for i, (f, _, lo, hi) in enumerate(leaves)]
    ranges = hist.sparkSession.createDataFrame(places, "place int, feature string, lo double, hi double")
    inside = ((F.col("lo") == float("-inf")) | (F.col("value") > F.col("lo"))) & (F.col("value") <= F.col("hi"))
    rows = hist.join(F.broadcast(ranges), "feature").filter(inside).drop("feature", "lo", "hi")

    def grow(table: pa.Table) -> pa.Table:
        place = table.column("place")[0].as_py()
        values = table.column("value").to_numpy()
        order = np.argsort(values, kind="stable")
        n = table.column("n").to_numpy()[order]
        if "label" in table.column_names:
            labels = table.column("label").combine_chunks().dictionary_encode().indices.to_numpy()
            splitter = _class_splitter(values[order], labels[order], n)
        else:
            splitter = _number_splitter(np.column_stack([n, table.column("s").to_numpy()[order]]).astype(float))
        steps = grow_steps(values[order], n_bins, limits[place], splitter)
        gains, cuts = (pa.array([[step[i] for step in steps]], pa.list_(pa.float64())) for i in (0, 1))
        return pa.table({"place": pa.array([place], pa.int32()), "gains": gains, "cuts": cuts})

    grown = rows.groupBy("place").applyInArrow(grow, "place int, gains array<double>, cuts array<double>").collect()
    return {leaves[r["place"]][:2]: list(zip(r["gains"], r["cuts"], strict=True)) for r in grown}


def _fit_edges(hist: DataFrame, mass: Column, vectors: Callable, kind: str, n_bins: int, local_rows: int) -> DataFrame:
    """Edges of the best-first tree of every feature in ``hist``, without a task that holds more than ``local_rows`` of it.

    Larger features are split level by level, all their large leaves in one distributed pass, until the leaves are
    small enough to be grown in one task each. A leaf grows in the same order whatever happens beside it, so the
    whole tree's order follows from merging the leaves' steps by their decrease.
    """
    facts = hist.groupBy("feature").agg(F.count(F.lit(1)).alias("rows"), F.sum(mass).cast("double").alias("mass")).collect()
    eps = {r["feature"]: 1e-12 * max(1.0, r["mass"]) for r in facts}
    inf = float("inf")
    large = {r["feature"]: r["rows"] for r in facts if r["rows"] > local_rows}
    local = [(f, 0, -inf, inf) for f in eps if f not in large]
    splits: dict[tuple, tuple] = {}  # (feature, leaf) -> (decrease, threshold, leaf to its left, leaf to its right)
    if large:
        vec, width = vectors(hist.filter(F.col("feature").isin(list(large))))
        vec = work_table(vec, "bin-vectors")
        pending = [(r["feature"], 0, -inf, inf, r["count"]) for r in vec.groupBy("feature").count().collect()]
        rows_per_value = {f: large[f] / d for f, *_, d in pending}
        next_leaf = 1
        # No leaf that takes as many splits to reach as the whole tree has is ever split.
        for _ in range(n_bins - 1):
            if not pending:
                break
            found = _evaluate_leaves(vec, pending, width, kind, min(local_rows, presets.LOCAL_FIT_ROWS))
            parts = []
            for f, leaf, lo, hi, d in pending:
                gain, v_left, v_right, left_rows = found.get((f, leaf), (0.0, None, None, None))
                if v_left is None or v_right is None or gain <= eps[f]:
                    continue
                splits[f, leaf] = (gain, (v_left + v_right) / 2.0, next_leaf, next_leaf + 1)
                parts += [(f, next_leaf, lo, v_left, left_rows), (f, next_leaf + 1, v_left, hi, d - left_rows)]
                next_leaf += 2
            pending = [p for p in parts if p[4] * rows_per_value[p[0]] > local_rows]
            local += [p[:4] for p in parts if p[4] * rows_per_value[p[0]] <= local_rows]
    steps = _grow_locally(hist, local, n_bins, eps) if local else {}

    def next_split(feature: str, leaf: int, done: int = 0) -> list[tuple]:
        """Decrease, negated threshold and what may be split afterwards, of a leaf of which ``done`` steps are taken."""
        if (feature, leaf) in splits:
            gain, cut, left, right = splits[feature, leaf]
            return [(gain, -cut, ((left, 0), (right, 0)))]
        return [(gain, -cut, ((leaf, done + 1),)) for gain, cut in steps.get((feature, leaf), [])[done : done + 1]]

    out = []
    for f in eps:
        frontier, cuts = next_split(f, 0), set()
        for _ in range(n_bins - 1):
            if not frontier:
                break
            best = max(frontier)
            frontier.remove(best)
            cuts.add(-best[1])
            frontier += [split for leaf, done in best[2] for split in next_split(f, leaf, done)]
        edges = [-inf, *sorted(cuts), inf]
        out.append((f, edges, len(edges) - 1))
    return hist.sparkSession.createDataFrame(out, _EDGES_SCHEMA)


def _with_all_features(fit: DataFrame, columns: list[str], edges: DataFrame) -> DataFrame:
    """Features without any value get the single bin [-inf, +inf]."""
    names = fit.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    whole = F.array(F.lit(float("-inf")), F.lit(float("inf")))
    return names.join(edges, "feature", "left").select(
        "feature",
        F.coalesce(F.col("edges"), whole).alias("edges"),
        F.coalesce(F.col("bins"), F.lit(1)).alias("bins"),
    )


# ---------------------------------------------------------------- edge validation

def edges_valid(edges: Column) -> Column:
    """Non-null, at least two values, strictly increasing."""
    pairs = F.arrays_zip(F.slice(edges, 1, F.size(edges) - 1), F.slice(edges, 2, F.size(edges)))
    increasing = F.forall(pairs, lambda p: p.getField("0") < p.getField("1"))
    return F.coalesce(edges.isNotNull() & (F.size(edges) >= 2) & increasing, F.lit(False))


def bin_summary(bins: DataFrame) -> DataFrame:
    """Validity, bin count and bin bounds per feature, and the mean bin count of valid rows."""
    e = F.col("edges")
    valid = edges_valid(e)
    per = bins.select(
        "feature",
        valid.alias("valid"),
        F.when(valid, F.size(e) - 1).cast("int").alias("bins"),
        F.when(valid, F.slice(e, 1, F.size(e) - 1)).alias("lower"),
        F.when(valid, F.slice(e, 2, F.size(e))).alias("upper"),
    )
    mean_bins = per.select(F.avg("bins")).scalar()
    return per.withColumn("mean_bins", mean_bins)


# ---------------------------------------------------------------- encodings

def piecewise_linear(x: Column, edges: Column, width: int) -> Column:
    """How far ``x`` reaches into each bin, from 0 to 1; zero-padded to ``width``.

    An outer edge may be null or lie on the wrong side of its bin's inner edge, where the data never reach
    into that bin. Such a bin is a step at the inner edge: the first one is full from there on, the last one
    only above. A single bin gives 0.5 everywhere, a null ``x`` a null encoding.
    """
    n_bins = F.size(edges) - 1

    def slot(i: int) -> Column:
        lo, hi = F.get(edges, F.lit(i)), F.get(edges, F.lit(i + 1))
        share = F.least(F.greatest((x - lo) / (hi - lo), F.lit(0.0)), F.lit(1.0))
        step = x >= hi if i == 0 else x > lo
        inside = F.when(lo < hi, share).otherwise(step.cast("double"))
        return F.when(n_bins == 1, F.lit(0.5)).when(F.lit(i) >= n_bins, F.lit(0.0)).otherwise(inside)

    return F.when(x.isNotNull(), F.array(*[slot(i) for i in range(width)]))


def fourier_features(x: Column, frequencies=presets.FOURIER_FREQUENCIES) -> Column:
    """[sin(2 pi x b) for b] followed by [cos(2 pi x b) for b]."""
    two_pi = 2.0 * np.pi
    return F.array(
        *[F.sin(F.lit(two_pi) * x * F.lit(b)) for b in frequencies],
        *[F.cos(F.lit(two_pi) * x * F.lit(b)) for b in frequencies],
    )
