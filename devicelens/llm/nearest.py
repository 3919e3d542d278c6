"""Exact nearest vectors by inner product: int8 tiles with error bounds first, then the survivors in full precision."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from devicelens.sources.tables import read_table
from devicelens.sources.workspace import ship_package

NEIGHBOURS = 20
TILE_ROWS = 8192
QUERY_EVERY = 20


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    """Vectors as rows of one matrix; shorter ones end in zeros."""
    found = table.column("vector").combine_chunks()
    sizes = found.value_lengths().to_numpy()
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = found.flatten().to_numpy()
    return out


def _quantised(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row as whole numbers from -127 to 127, and the unit that they count."""
    unit = np.abs(x).max(axis=1) / 127
    return np.rint(x / unit[:, None]), unit


def _candidates(ids: np.ndarray, x: np.ndarray, k: int) -> np.ndarray:
    """Rows that can be among the ``k`` nearest: of equal vectors only the ``k + 1`` with the smallest ids can."""
    raw = np.ascontiguousarray(x).view(np.dtype((np.void, x.itemsize * x.shape[1]))).reshape(-1)
    which = np.unique(raw, return_inverse=True)[1].reshape(-1)
    order = np.lexsort((ids, which))
    new = np.ones(len(order), bool)
    new[1:] = (ids[order[1:]] != ids[order[:-1]]) | (which[order[1:]] != which[order[:-1]])
    order = order[new]
    group = which[order]
    return np.sort(order[np.arange(len(order)) - np.searchsorted(group, group) <= k])


def nearest_in_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, x: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of queries and rows, and scores, of each query's ``k`` best rows of a tile; a query's own id is left out."""
    rows = _candidates(ids, x, k)
    x, ids = x[rows], ids[rows]
    exact_type = np.float32 if 127 * 127 * x.shape[1] < 1 << 24 else np.float64
    whole, unit = _quantised(x)
    tile, weight = whole.astype(exact_type).T, np.abs(x).sum(axis=1)
    columns = np.ascontiguousarray(x.T)
    found = []
    for at in range(0, len(queries), 256):
        q = queries[at : at + 256]
        q_whole, q_unit = _quantised(q)
        near = (q_whole.astype(exact_type) @ tile) * (q_unit[:, None] * unit)
        # Rounding moves each component by half a unit at most; a little more covers the arithmetic itself.
        error = 0.5000001 * (np.abs(q_whole).sum(axis=1)[:, None] * q_unit[:, None] * unit + q_unit[:, None] * weight)
        own = query_ids[at : at + 256, None] == ids
        low = np.where(own, -np.inf, near - error)
        least = np.partition(low, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(q), -np.inf)
        i, j = np.nonzero((near + error >= least[:, None]) & ~own)
        score = np.zeros(len(i))
        for d, column in enumerate(columns):  # one order of summation for all pairs keeps ties ties
            score += q[i, d] * column[j]
        order = np.lexsort((ids[j], -score, i))
        i, j, score = i[order], j[order], score[order]
        best = np.arange(len(i)) - np.searchsorted(i, i) < k
        found.append((i[best] + at, rows[j[best]], score[best]))
    return tuple(np.concatenate(parts) for parts in zip(*found, strict=True))


def _spread(parts: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")


def _every(parts: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))


def nearest_vectors(rows: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", k: int = NEIGHBOURS, tile_rows: int = TILE_ROWS) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``key`` and ``score`` of the ``k`` rows with the largest inner product per query.

    The result is exact, in double precision; ties go to the smaller key, and with fewer than ``k`` other rows all of
    them come. Vectors that are null, empty, all zero or hold a null, NaN or infinite component take no part; missing
    last components of shorter vectors count as zero. A row that is repeated counts once. The keys are whole numbers.
    Every block of queries meets every tile of rows in a task of its own.
    """
    ship_package(rows.sparkSession)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(finite & F.exists(vector, lambda x: x != 0)).withColumn("is query", is_query)
    usable = usable.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), "is query")
    n, n_queries, width = usable.agg(F.count("*"), F.count_if("is query"), F.max(F.size("vector"))).first()
    tiles, blocks = max(1, math.ceil(n / tile_rows)), max(1, math.ceil(n_queries / tile_rows))
    queries = usable.where("`is query`").dropDuplicates(["id"]).select("id", "vector", _spread(blocks).alias("block"), _every(tiles).alias("tile"))
    others = usable.select("id", "vector", _spread(tiles).alias("tile"), _every(blocks).alias("block"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not (left.num_rows and right.num_rows):
            none = np.zeros(0, np.int64)
            return pa.table({"query_id": none, "id": none, "score": none.astype(float)})
        query_ids, ids = left.column("id").to_numpy(), right.column("id").to_numpy()
        i, j, score = nearest_in_tile(query_ids, _matrix(left, width), ids, _matrix(right, width), k)
        return pa.table({"query_id": query_ids[i], "id": ids[j], "score": score})

    found = queries.groupBy("block", "tile").cogroup(others.groupBy("block", "tile")).applyInArrow(search, "query_id long, id long, score double")
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, among all."""
    return nearest_vectors(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)
