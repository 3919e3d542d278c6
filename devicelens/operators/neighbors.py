"""Nearest-neighbour graphs over a vector column, and operations on the edge table.

Exact search is blocked: rows are hashed into tiles of bounded size, every
(query tile, candidate tile) pair is searched in one Arrow task with NumPy, each task
keeps only the top k + 1 candidates per query row, and a window over those few
candidates per row picks the final ranking. Pairs are never materialised as rows.
Within a task a product in single precision rules out nearly all pairs; only those that
may beat the candidates found so far are scored.

``block_col`` restricts candidates to rows of the same block (e.g. a training
mini-batch); tiles are formed within blocks, so a large block is still split.
The approximate search orders rows by random-hyperplane signatures and scores
fixed-size windows of that order exactly, in several independent orders.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from devicelens import presets
from devicelens.functions.hashing import seeded_hash
from devicelens.operators.sampling import rank_within_groups
from devicelens.sources.workspace import ship_package

_EDGE_SCHEMA = "packet_id long, neighbor_id long, score double, rscore double"


def _scores(q: np.ndarray, c: np.ndarray, metric: str, temperature: float) -> np.ndarray:
    if metric == "cosine":
        qn = np.maximum(np.linalg.norm(q, axis=1), presets.NORM_FLOOR)
        cn = np.maximum(np.linalg.norm(c, axis=1), presets.NORM_FLOOR)
        s = (q @ c.T) / qn[:, None] / cn[None, :]
    elif metric == "euclidean":
        # Exact distances for self and copies: compute differences directly.
        s = np.concatenate([-np.sqrt(((q[i : i + 32, None, :] - c) ** 2).sum(-1)) for i in range(0, len(q), 32)])
    elif metric == "dot":
        s = q @ c.T
    else:
        raise ValueError(f"unknown similarity metric {metric!r}")
    return s / temperature


Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]  # places of query and candidate, and their score


def _near_by_distance(q: np.ndarray, c: np.ndarray, take: int, temperature: float, decimals: int) -> Pairs | None:
    """The best ``take`` candidates of each query by distance, ties to the first; None if too many pairs are about as near.

    Squares of distances from one matrix product are off by rounding, so they only tell which pairs may be near.
    """
    qq, cc = (q**2).sum(1), (c**2).sum(1)
    squares = qq[:, None] + cc - 2.0 * (q @ c.T)
    if not np.isfinite(squares).all():
        return None
    error = 8 * (q.shape[1] + 4) * np.finfo(float).eps * (qq + cc.max())
    # Scores that are equal once rounded differ by less than two units of the last decimal.
    reach = np.sqrt(np.maximum(np.partition(squares, take - 1, axis=1)[:, take - 1] + error, 0)) + 2 * 10.0**-decimals * temperature
    near = squares <= (reach**2 + 2 * error)[:, None]
    if np.count_nonzero(near) > 16 * take * len(q):
        return None
    rows, cols = np.nonzero(near)
    s = -np.sqrt(((q[rows] - c[cols]) ** 2).sum(-1)) / temperature
    order = np.lexsort((cols, -np.round(s, decimals), rows))
    order = order[np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < take]
    return rows[order], cols[order], s[order]


def _near_by_score(s: np.ndarray, take: int, decimals: int) -> Pairs:
    """The best ``take`` candidates of each query from all scores, ties to the first."""
    kth = np.partition(s, -take, axis=1)[:, -take]
    rows, cols = np.nonzero(s >= (kth - 2 * 10.0**-decimals - 1e-14 * np.abs(kth))[:, None])
    r, bar = np.round(s[rows, cols], decimals), np.round(kth, decimals)[rows]
    above, tied = np.flatnonzero(r > bar), np.flatnonzero(r == bar)
    room = take - np.bincount(rows[above], minlength=len(s))
    place = np.arange(len(tied)) - np.searchsorted(rows[tied], rows[tied])
    kept = np.concatenate([above, tied[place < room[rows[tied]]]])
    return rows[kept], cols[kept], s[rows[kept], cols[kept]]


FIRST_ROWS, QUERY_ROWS, SPAN_ROWS = 1024, 256, 1024


def _pair_scores(q: np.ndarray, c: np.ndarray, metric: str, temperature: float) -> np.ndarray:
    """The score of each row of ``q`` with the same row of ``c``."""
    if metric == "euclidean":
        return -np.sqrt(((q - c) ** 2).sum(1)) / temperature
    s = np.einsum("ij,ij->i", q, c)
    if metric == "cosine":
        s = s / np.maximum(np.linalg.norm(q, axis=1), presets.NORM_FLOOR) / np.maximum(np.linalg.norm(c, axis=1), presets.NORM_FLOOR)
    return s / temperature


class _Screen:
    """Tells by one product in single precision which candidates may reach a score; it never leaves out one that does."""

    def __init__(self, q: np.ndarray, c: np.ndarray, metric: str, temperature: float):
        self.metric, self.temperature = metric, temperature
        if metric == "cosine":
            q, c = (v / np.maximum(np.linalg.norm(v, axis=1), presets.NORM_FLOOR)[:, None] for v in (q, c))
        elif metric == "euclidean":
            # Of |q - c|^2 = |q|^2 - (2 q . c - |c|^2) only the bracket differs between candidates. Distances don't
            # change if all vectors are moved and measured in a larger unit, but rounding errors get small.
            middle = c.mean(0)
            q, c = q - middle, c - middle
            self.unit = max(np.linalg.norm(q, axis=1).max(), np.linalg.norm(c, axis=1).max()) or 1.0
            q, c = q / self.unit, c / self.unit
            self.squares = (q**2).sum(1)
            q, c = np.column_stack([2 * q, -np.ones(len(q))]), np.column_stack([c, (c**2).sum(1)])
        self.lengths = np.maximum(np.linalg.norm(q, axis=1), np.finfo(float).tiny)
        self.longest = np.linalg.norm(c, axis=1).max() or 1.0
        self.q = (q / self.lengths[:, None]).astype(np.float32)
        self.c = np.column_stack([c / self.longest, np.ones(len(c))]).astype(np.float32)

    def queries(self, block: slice, scores: np.ndarray) -> np.ndarray:
        """The queries of ``block``, whose product with a row of ``self.c`` is negative only if its score is below ``scores``."""
        least = scores * self.temperature
        if self.metric == "euclidean":
            least = np.where(least > 0, np.inf, self.squares[block] - (least / self.unit) ** 2)
        with np.errstate(over="ignore"):
            # Products of these vectors lie between -1 and 1.
            least = np.clip(least / self.lengths[block] / self.longest, -2, 2)
        error = 3 * (self.c.shape[1] + 4) * np.finfo(np.float32).eps
        return np.column_stack([self.q[block], error - least]).astype(np.float32)


def _nearest(q: np.ndarray, c: np.ndarray, take: int, metric: str, temperature: float, decimals: int) -> Pairs:
    """The best ``take`` candidates of each query, ties to the first.

    The first candidates are all scored. Then each stretch is as long as all before it, so that only about ``take``
    of its candidates beat the best so far, however many there are.
    """
    first = max(FIRST_ROWS, 4 * take)
    screen = _Screen(q, c, metric, temperature) if len(c) > first else None
    product, may = np.empty(QUERY_ROWS * SPAN_ROWS, np.float32), np.zeros(QUERY_ROWS * SPAN_ROWS + 8, bool)
    found = []
    for start in range(0, len(q), QUERY_ROWS if screen else max(len(q), 1)):
        block = slice(start, start + QUERY_ROWS if screen else len(q))
        own = q[block]
        near = _near_by_distance(own, c[:first], take, temperature, decimals) if metric == "euclidean" else None
        rows, cols, s = near or _near_by_score(_scores(own, c[:first], metric, temperature), take, decimals)
        done = first
        while done < len(c):
            worst = np.full(len(own), np.inf)
            np.minimum.at(worst, rows, np.round(s, decimals))
            worst[np.bincount(rows, minlength=len(own)) < take] = -np.inf
            # A later candidate loses a tie, so its score must be higher once rounded.
            queries = screen.queries(block, worst + 0.4 * 10.0**-decimals - 1e-14 * np.abs(np.where(np.isfinite(worst), worst, 0)))
            parts, end = [(rows, cols, s)], min(2 * done, len(c))
            for at in range(done, end, SPAN_ROWS):
                span = screen.c[at : min(at + SPAN_ROWS, end)]
                size = len(own) * len(span)
                np.matmul(queries, span.T, out=product[:size].reshape(len(own), len(span)))
                np.greater_equal(product[:size], np.float32(0), out=may[:size])
                may[size : size + 8] = False
                # Nearly all are false, so eight at a time are looked at first.
                eights = np.flatnonzero(may[: -(-size // 8) * 8].view(np.uint64) != 0)
                hits = (eights[:, None] * 8 + np.arange(8))[may[: -(-size // 8) * 8].reshape(-1, 8)[eights]]
                for some in np.split(hits, range(1 << 16, len(hits), 1 << 16)):
                    i, j = some // len(span), some % len(span) + at
                    scores = _pair_scores(own[i], c[j], metric, temperature)
                    better = np.round(scores, decimals) > worst[i]
                    parts.append((i[better], j[better], scores[better]))
            rows, cols, s = (np.concatenate(x) for x in zip(*parts, strict=True))
            order = np.lexsort((cols, -np.round(s, decimals), rows))
            order = order[np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < take]
            rows, cols, s, done = rows[order], cols[order], s[order], end
        found.append((rows + start, cols, s))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _top_candidates(k1: int, metric: str, temperature: float, decimals: int):
    """Arrow function: best ``k1`` candidates of one tile for each query row of another."""

    def run(queries: pd.DataFrame, cands: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or cands.empty:
            return pd.DataFrame(columns=["packet_id", "neighbor_id", "score", "rscore"])
        cands = cands.sort_values("id")
        q = np.stack(queries["vec"].to_numpy()).astype(np.float64)
        c = np.stack(cands["vec"].to_numpy()).astype(np.float64)
        qid = queries["id"].to_numpy(dtype=np.int64)
        cid = cands["id"].to_numpy(dtype=np.int64)
        take = min(k1, len(cid))
        rows, cols, s = _nearest(q, c, take, metric, temperature, decimals)
        return pd.DataFrame({"packet_id": qid[rows], "neighbor_id": cid[cols], "score": s, "rscore": np.round(s, decimals)})

    return run


def knn_candidates(
    rows: DataFrame,
    id_col: str = presets.PACKET_ID,
    vec_col: str = "embedding",
    k: int = presets.KNN_K,
    metric: str = "cosine",
    temperature: float = presets.KNN_TEMPERATURE,
    block_col: str | None = None,
    tile_rows: int = 65536,
    decimals: int = presets.SCORE_DECIMALS,
) -> DataFrame:
    """Per (query row, group of candidate tiles): the best k + 1 candidates, before the final ranking.

    Tiles have at most ``tile_rows`` rows, fewer for small tables and long vectors. A task searches four candidate tiles
    for one query tile.
    """
    ship_package(rows.sparkSession)
    vec = F.col(vec_col) if dict(rows.dtypes)[vec_col] == "array<float>" else F.col(vec_col).cast("array<double>")
    base = rows.filter(F.col(vec_col).isNotNull()).select(
        F.col(id_col).alias("id"), vec.alias("vec"), (F.col(block_col) if block_col else F.lit(0)).alias("_block")
    )
    # Tiles per block from a small per-block count table.
    sizes = base.groupBy("_block").agg(F.count(F.lit(1)).alias("_n"), F.max(F.size("vec")).alias("_width"))
    room = F.least(F.lit(tile_rows), F.greatest(F.lit(2048), F.col("_n") / 16), F.greatest(F.lit(256), F.lit(1 << 20) / F.col("_width")))
    sizes = sizes.select("_block", F.ceil(F.col("_n") / room).cast("int").alias("_tiles"))
    tiled = base.join(sizes, "_block").withColumn("_tile", F.pmod(F.xxhash64("id"), F.col("_tiles")).cast("int"))
    groups = F.sequence(F.lit(0), F.floor((F.col("_tiles") - 1) / 4).cast("int"))
    queries = tiled.select("_block", F.col("_tile").alias("_qt"), F.explode(groups).alias("_ct"), "id", "vec")
    cands = tiled.select(
        F.col("_block").alias("_cblock"),
        F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1)).alias("_cqt"),
        F.floor(F.col("_tile") / 4).cast("int").alias("_cct"),
        F.col("id").alias("cid"),
        F.col("vec").alias("cvec"),
    )

    if block_col is None:
        # Few groups that take long each: partitions must not be merged because they hold little data.
        parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        queries, cands = queries.repartition(parts, "_block", "_qt", "_ct"), cands.repartition(parts, "_cblock", "_cqt", "_cct")

    def unpacked(table: pa.Table, id_name: str, vec_name: str) -> tuple[np.ndarray, np.ndarray]:
        ids = table.column(id_name).to_numpy().astype(np.int64)
        vectors = table.column(vec_name).combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return ids, vectors.astype(np.float64).reshape(len(ids), -1)

    def search(query_rows: pa.Table, cand_rows: pa.Table) -> pa.Table:
        if not query_rows.num_rows or not cand_rows.num_rows:
            found = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        else:
            (qid, q), (cid, c) = unpacked(query_rows, "id", "vec"), unpacked(cand_rows, "cid", "cvec")
            order = np.argsort(cid, kind="stable")
            cid, c = cid[order], c[order]
            places, others, s = _nearest(q, c, min(k + 1, len(cid)), metric, float(temperature), decimals)
            found = qid[places], cid[others], s
        return pa.table(dict(zip(("packet_id", "neighbor_id", "score", "rscore"), (*found, np.round(found[2], decimals)), strict=True)))

    return queries.groupBy("_block", "_qt", "_ct").cogroup(cands.groupBy("_cblock", "_cqt", "_cct")).applyInArrow(search, _EDGE_SCHEMA)


def knn_edges(
    rows: DataFrame,
    id_col: str = presets.PACKET_ID,
    vec_col: str = "embedding",
    k: int = presets.KNN_K,
    metric: str = "cosine",
    temperature: float = presets.KNN_TEMPERATURE,
    block_col: str | None = None,
    tile_rows: int = 65536,
    decimals: int = presets.SCORE_DECIMALS,
) -> DataFrame:
    """Top min(k + 1, n) neighbours per row (self is a candidate): ``(packet_id, rank, neighbor_id, score)``.

    Ranking compares scores rounded to ``decimals``, ties by neighbour id ascending.
    """
    partial = knn_candidates(
        rows, id_col, vec_col, k, metric, temperature, block_col, tile_rows, decimals
    )
    return rank_edges(partial, k + 1)


def rank_edges(candidates: DataFrame, keep: int) -> DataFrame:
    """Final ranking over each row's few candidates (ties by neighbour id)."""
    w = Window.partitionBy("packet_id").orderBy(F.desc("rscore"), F.asc("neighbor_id"))
    return (
        candidates.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= keep)
        .select("packet_id", "rank", "neighbor_id", "score")
    )


def _hyperplanes(dim: int, bits: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((bits, dim))


def signature_expr(vec: Column, planes: np.ndarray) -> Column:
    """Random-hyperplane signature as a long: bit b set when vec . plane_b >= 0."""
    bits = []
    nbits = planes.shape[0]
    for b in range(nbits):
        dot = F.aggregate(
            F.zip_with(vec, F.array(*[F.lit(float(x)) for x in planes[b]]), lambda u, v: u * v),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
        bits.append(F.when(dot >= 0, F.lit(1 << (nbits - 1 - b))).otherwise(F.lit(0)))
    total = bits[0]
    for e in bits[1:]:
        total = total + e
    return total.cast("long")


def approx_knn_edges(
    rows: DataFrame,
    dim: int,
    id_col: str = presets.PACKET_ID,
    vec_col: str = "embedding",
    k: int = presets.KNN_K,
    tables: int | None = None,
    window_rows: int = 128,
    bits: int = 16,
    seed: int = presets.SEED,
) -> DataFrame:
    """Approximate cosine neighbours with exact scores.

    For each of ``tables`` random hyperplane sets, rows are ordered by signature
    (hash-bucketed exact ranks, so no single task sorts a hot signature) and cut
    into consecutive windows of ``window_rows`` rows, twice with a half-window
    shift. Each window is scored exactly as a block; the union of candidates is
    ranked per row. Every row shares a window of at least ``window_rows`` rows
    (or all rows), so it always gets min(k + 1, n) neighbours.

    A window holds a smaller share of a larger table, so by default the number of
    tables grows with the rows: 10 for 4,000, 15 for 50,000, 23 for a million.
    """
    if window_rows < k + 1:
        raise ValueError("window_rows must be at least k + 1")
    base = rows.filter(F.col(vec_col).isNotNull()).select(
        F.col(id_col), F.col(vec_col).cast("array<double>").alias("_vec")
    )
    n = base.count()
    tables = tables or max(8, math.ceil(10 * (n / 4000) ** 0.15))
    last = max(0, n // window_rows - 1)
    sigs = [signature_expr(F.col("_vec"), _hyperplanes(dim, bits, seed + t)) for t in range(tables)]
    tie = F.shiftright(seeded_hash(seed, "ann", id_col), bits)
    per_table = base.select(
        id_col, "_vec", F.posexplode(F.array(*sigs)).alias("_g", "_sig")
    ).withColumn("_o", F.col("_sig") * F.lit(1 << (52 - bits)) + tie)
    ranked = _rank_by(per_table.drop("_sig"), F.col("_o"), id_col)
    half = window_rows // 2
    shifted = ranked.select(
        id_col, "_vec", "_g", "_rank", F.explode(F.array(F.lit(0), F.lit(half))).alias("_shift")
    )
    # Windows that would hold fewer than window_rows rows at either end fold inward.
    raw = F.floor((F.col("_rank") - 1 + F.col("_shift")) / window_rows)
    lo = F.when(F.col("_shift") > 0, F.lit(1)).otherwise(F.lit(0))
    hi = F.when(F.col("_shift") > 0, F.lit(max(1, (n + half) // window_rows - 1))).otherwise(F.lit(last))
    block = F.least(F.greatest(raw, lo), F.greatest(hi, lo))
    keyed = shifted.withColumn(
        "_block", (F.col("_g") * 2 + (F.col("_shift") > 0).cast("int")).cast("long") * F.lit(1 << 40) + block
    )
    # Many windows per Arrow call: windows are grouped into super-blocks of 32.
    ship_package(rows.sparkSession)
    fn = _top_candidates(k + 1, "cosine", 1.0, presets.SCORE_DECIMALS)

    def per_window(pdf: pd.DataFrame) -> pd.DataFrame:
        parts = [
            fn(g[["id", "vec"]], g[["id", "vec"]]) for _, g in pdf.groupby("_block", sort=False)
        ]
        return pd.concat(parts, ignore_index=True) if parts else fn(pdf[["id", "vec"]], pdf[["id", "vec"]])

    grouped = keyed.select(
        F.col(id_col).alias("id"), F.col("_vec").alias("vec"), "_block",
        F.floor(F.col("_block") / 32).alias("_super"),
    )
    candidates = grouped.groupBy("_super").applyInPandas(per_window, _EDGE_SCHEMA)
    return rank_edges(candidates.dropDuplicates(["packet_id", "neighbor_id"]), k + 1)


def _rank_by(df: DataFrame, order: Column, id_col: str) -> DataFrame:
    """Exact global rank by a 52-bit order key, bucketed so no task ranks everything."""
    keyed = df.withColumn("_o", order)
    buckets = keyed.withColumn("_bucket", F.shiftright(F.col("_o"), 40)).groupBy("_g", "_bucket").agg(
        F.count(F.lit(1)).alias("_c")
    )
    offsets = buckets.select(
        "_g",
        "_bucket",
        F.coalesce(
            F.sum("_c").over(
                Window.partitionBy("_g").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_off"),
    )
    w = Window.partitionBy("_g", "_bucket").orderBy("_o", id_col)
    return (
        keyed.withColumn("_bucket", F.shiftright(F.col("_o"), 40))
        .join(offsets, ["_g", "_bucket"])
        .withColumn("_rank", F.col("_off") + F.row_number().over(w))
        .drop("_o", "_bucket", "_off")
    )


def edge_stats(edges: DataFrame) -> DataFrame:
    s = F.col("score")
    return edges.agg(
        F.count(F.lit(1)).alias("edges"),
        F.avg(s).alias("mean_score"),
        F.stddev_samp(s).alias("std_score"),
        F.min(s).alias("min_score"),
        F.max(s).alias("max_score"),
    )


def labeled_edges(edges: DataFrame, rows: DataFrame, label_col: str = "device_class") -> DataFrame:
    """Edges with the label of both ends and whether they agree."""
    src = rows.select(F.col(presets.PACKET_ID).alias("packet_id"), F.col(label_col).alias("device_class"))
    dst = rows.select(F.col(presets.PACKET_ID).alias("neighbor_id"), F.col(label_col).alias("neighbor_class"))
    return edges.join(src, "packet_id").join(dst, "neighbor_id").select(
        "packet_id", "rank", "neighbor_id", "score", "device_class", "neighbor_class",
        (F.col("device_class") == F.col("neighbor_class")).alias("same"),
    )


def dot_expr(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def neighbor_aggregate(edges: DataFrame, rows: DataFrame, vec_col: str = "embedding") -> DataFrame:
    """Softmax(q . k / sqrt(d)) over each row's neighbours, then the weighted sum of their vectors.

    Each row has at most k + 1 edges, so the per-row window and the collected
    (weight, vector) list are bounded by k + 1.
    """
    vecs = rows.filter(F.col(vec_col).isNotNull()).select(
        presets.PACKET_ID, F.col(vec_col).cast("array<double>").alias("_v")
    )
    q = vecs.withColumnRenamed("_v", "_q")
    kv = vecs.withColumnRenamed(presets.PACKET_ID, "neighbor_id").withColumnRenamed("_v", "_k")
    joined = edges.select("packet_id", "neighbor_id").join(q, "packet_id").join(kv, "neighbor_id")
    logit = dot_expr(F.col("_q"), F.col("_k")) / F.sqrt(F.size(F.col("_q")).cast("double"))
    w = Window.partitionBy("packet_id")
    weighted = joined.withColumn("_s", logit).withColumn("_m", F.max("_s").over(w)).withColumn(
        "_e", F.exp(F.col("_s") - F.col("_m"))
    ).withColumn("_w", F.col("_e") / F.sum("_e").over(w))
    grouped = weighted.groupBy("packet_id").agg(F.collect_list(F.struct("_w", "_k")).alias("_items"))
    first = F.element_at(F.col("_items"), 1)
    zero = F.transform(first.getField("_k"), lambda _: F.lit(0.0))
    total = F.aggregate(
        F.col("_items"),
        zero,
        lambda acc, it: F.zip_with(acc, it.getField("_k"), lambda a, v: a + it.getField("_w") * v),
    )
    return grouped.select("packet_id", total.alias("aggregate"))


def mean_pool_expr(tokens: Column) -> Column:
    """Element-wise mean of a row's token vectors."""
    first = F.element_at(tokens, 1)
    zero = F.transform(first, lambda _: F.lit(0.0))
    summed = F.aggregate(tokens, zero, lambda acc, t: F.zip_with(acc, t, lambda a, v: a + v))
    return F.transform(summed, lambda v: v / F.size(tokens))


def affine_expr(vec: Column, weights: list[list[float]], bias: list[float]) -> Column:
    """W vec + b with a small supplied map (inlined as literals)."""
    return F.array(
        *[
            dot_expr(vec, F.array(*[F.lit(float(x)) for x in row])) + F.lit(float(b))
            for row, b in zip(weights, bias)
        ]
    )


@dataclass(frozen=True)
class AttentionHead:
    """Projections of one head; each is a matrix with one row per output value."""

    query: list[list[float]]
    key: list[list[float]]
    value: list[list[float]]


def _project(vec: Column, matrix: list[list[float]]) -> Column:
    return affine_expr(vec, matrix, [0.0] * len(matrix))


def multi_head_attention(edges: DataFrame, rows: DataFrame, heads: list[AttentionHead], output: list[list[float]] | None = None, tokens_col: str = "tokens") -> DataFrame:
    """Blend every token with the tokens at its position in the row's neighbours: ``(packet_id, position, attended)``.

    Each head weighs the neighbours by softmax(query . key / sqrt(d)) and sums their values; the heads' results stand
    one after the other and go through ``output``, if given. A row has at most as many neighbours as ``edges`` lists.
    """
    tokens = rows.select(F.col(presets.PACKET_ID).alias("packet_id"), F.posexplode(tokens_col).alias("position", "_t"))
    tokens = tokens.withColumn("_t", F.col("_t").cast("array<double>"))
    queries = tokens.select("packet_id", "position", *[_project(F.col("_t"), h.query).alias(f"_q{i}") for i, h in enumerate(heads)])
    others = [p for i, h in enumerate(heads) for p in (_project(F.col("_t"), h.key).alias(f"_k{i}"), _project(F.col("_t"), h.value).alias(f"_v{i}"))]
    others = tokens.select(F.col("packet_id").alias("neighbor_id"), "position", *others)
    pairs = edges.select("packet_id", "neighbor_id").join(queries, "packet_id").join(others, ["neighbor_id", "position"])
    scores = [(dot_expr(F.col(f"_q{i}"), F.col(f"_k{i}")) / len(h.key) ** 0.5).alias(f"s{i}") for i, h in enumerate(heads)]
    met = F.array_sort(F.collect_list(F.struct("neighbor_id", *scores, *[F.col(f"_v{i}").alias(f"v{i}") for i in range(len(heads))])))
    met = pairs.groupBy("packet_id", "position").agg(met.alias("_met"))

    def blend(i: int, head: AttentionHead) -> Column:
        top = F.array_max(F.transform("_met", lambda m: m[f"s{i}"]))
        weights = F.transform("_met", lambda m: F.exp(m[f"s{i}"] - top))
        summed = F.aggregate(F.arrays_zip(weights.alias("w"), F.col("_met").alias("m")), F.array(*[F.lit(0.0)] * len(head.value)),
                             lambda acc, x: F.zip_with(acc, x["m"][f"v{i}"], lambda a, v: a + x["w"] * v))
        whole = F.aggregate(weights, F.lit(0.0), lambda acc, w: acc + w)
        return F.transform(summed, lambda v: v / whole)

    attended = F.concat(*[blend(i, head) for i, head in enumerate(heads)])
    return met.select("packet_id", "position", (attended if output is None else _project(attended, output)).alias("attended"))
