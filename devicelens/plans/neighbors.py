"""Neighbour-graph jobs over encoded packet rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicelens.operators import neighbors
from devicelens.sources.tables import PacketTables


def _rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return PacketTables(spark, base_dir).encoded_rows


def knn_cosine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact cosine neighbours over the whole table, self included."""
    return neighbors.knn_edges(_rows(spark, base_dir), metric="cosine")


def knn_euclidean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact negative-Euclidean neighbours over the whole table."""
    return neighbors.knn_edges(_rows(spark, base_dir), metric="euclidean")


def knn_dot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact raw dot-product neighbours over the whole table."""
    return neighbors.knn_edges(_rows(spark, base_dir), metric="dot")


def batch_local_knn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cosine neighbours within each mini-batch."""
    return neighbors.knn_edges(_rows(spark, base_dir), metric="cosine", block_col="batch_no")


def approx_knn_cosine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate cosine neighbours with exact scores."""
    rows = _rows(spark, base_dir)
    dim = rows.filter(F.col("embedding").isNotNull()).select(F.size("embedding")).first()
    return neighbors.approx_knn_edges(rows, dim=int(dim[0]) if dim else 1)


def knn_similarity_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and sample std of cosine edge scores."""
    return neighbors.edge_stats(knn_cosine(spark, base_dir))


def knn_labeled_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cosine edges with both ends' device classes."""
    return neighbors.labeled_edges(knn_cosine(spark, base_dir), _rows(spark, base_dir))


def neighbor_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attention-weighted blend of each row's neighbour embeddings."""
    rows = _rows(spark, base_dir)
    return neighbors.neighbor_aggregate(neighbors.knn_edges(rows, metric="cosine"), rows)


def mean_pool(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of each row's token vectors."""
    rows = _rows(spark, base_dir)
    return rows.select("packet_id", neighbors.mean_pool_expr(F.col("tokens").cast("array<array<double>>")).alias("pooled"))


def multi_head_attention(rows: DataFrame, heads: list[neighbors.AttentionHead], output: list[list[float]] | None = None) -> DataFrame:
    """Blend each row's feature tokens with those of its nearest rows, by the mean of their tokens."""
    pooled = rows.withColumn("pooled", neighbors.mean_pool_expr(F.col("tokens").cast("array<array<double>>")))
    return neighbors.multi_head_attention(neighbors.knn_edges(pooled, vec_col="pooled", metric="cosine"), rows, heads, output)


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _knn_sql(score: str, block: str = "") -> str:
    return f"""
WITH e AS (SELECT packet_id, batch_no, embedding::DOUBLE[] AS v FROM encoded_rows WHERE embedding IS NOT NULL),
s AS (SELECT a.packet_id, b.packet_id AS neighbor_id, {score} AS score FROM e a JOIN e b ON true {block}),
r AS (SELECT *, row_number() OVER (PARTITION BY packet_id ORDER BY round(score, 6) DESC, neighbor_id) AS rank FROM s)
SELECT packet_id, rank::INT AS rank, neighbor_id, score FROM r WHERE rank <= 6
"""


_COSINE = (
    "list_dot_product(a.v, b.v) / greatest(sqrt(list_dot_product(a.v, a.v)), 1e-12)"
    " / greatest(sqrt(list_dot_product(b.v, b.v)), 1e-12)"
)

KNN_COSINE_SQL = _knn_sql(_COSINE)
KNN_DOT_SQL = _knn_sql("list_dot_product(a.v, b.v)")
KNN_EUCLIDEAN_SQL = _knn_sql("-sqrt(list_sum(list_transform(list_zip(a.v, b.v), lambda p: (p[1] - p[2]) * (p[1] - p[2]))))")
BATCH_LOCAL_KNN_SQL = _knn_sql(_COSINE, "AND a.batch_no = b.batch_no")

KNN_SIMILARITY_STATS_SQL = f"""
WITH edges AS ({KNN_COSINE_SQL})
SELECT count(*) AS edges, avg(score) AS mean_score, stddev_samp(score) AS std_score,
       min(score) AS min_score, max(score) AS max_score FROM edges
"""

MEAN_POOL_SQL = """
SELECT packet_id,
       list_transform(range(1, len(tokens[1]) + 1), lambda j: list_avg(list_transform(tokens, lambda t: t[j]::DOUBLE))) AS pooled
FROM encoded_rows
"""
