"""Vectors for categorical cells from a supplied table of learned token vectors.

The table has ``column_name``, ``value`` and ``vector``; a null value marks the vector of the column's missing cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devicelens import presets
from devicelens.operators.features import look_up, to_long
from devicelens.operators.joins import small_side

PID = presets.PACKET_ID


def cell_vectors(df: DataFrame, vectors: DataFrame, columns: list[str], id_col: str = PID) -> DataFrame:
    """One row per cell: ``id_col``, ``position`` of its column, ``value``, ``vector`` and ``missing``.

    A null cell, or a value that the table lacks, takes its column's missing vector (null, if there is none) and is
    marked ``missing``. Values match exactly.
    """
    places = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, position int")
    of_missing = vectors.filter("value is null").select("column_name", F.col("vector").alias("missing_vector"))
    places = places.join(of_missing, "column_name", "left")  # one row per column
    cells = look_up(to_long(df, columns, (id_col,)), vectors.filter("value is not null").select("column_name", "value", "vector"), id_col)
    return cells.join(small_side(places), "column_name").select(
        id_col, "position", "value", F.coalesce("vector", "missing_vector").alias("vector"), F.col("vector").isNull().alias("missing")
    )


def mean_embeddings(cells: DataFrame, id_col: str = PID) -> DataFrame:
    """``embedding``, the element-wise mean of a row's cell vectors, and ``missing``, how many of them stand for missing cells."""
    found = cells.groupBy(id_col).agg(
        F.array_sort(F.collect_list(F.when(F.col("vector").isNotNull(), F.struct("position", "vector")))).alias("_v"),
        F.count_if("missing").cast("int").alias("missing"),
    )
    # Missing elements make the sum start from the first vector, whatever the vectors' length is.
    total = F.aggregate("_v", F.array().cast("array<double>"), lambda acc, v: F.zip_with(acc, v["vector"], lambda x, y: F.coalesce(x, F.lit(0.0)) + y))
    return found.select(id_col, F.transform(total, lambda x: x / F.size("_v")).alias("embedding"), "missing")


def sequence_embeddings(
    cells: DataFrame, columns: list[str], column_bias: DataFrame | None = None, position_vectors: DataFrame | None = None, id_col: str = PID
) -> DataFrame:
    """``vectors``: a row's cell vectors (from :func:`cell_vectors`) in column order, as sequence models read them.

    ``column_bias`` (``column_name``, ``vector``) is added to cells with a vector of their own, ``position_vectors``
    (``position`` from 1, ``vector``) to all cells; columns and positions that they lack get nothing added.
    """
    places = cells.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, position int")
    bias, place = F.lit(None).cast("array<double>"), F.lit(None).cast("array<double>")
    if column_bias is not None:
        places, bias = places.join(column_bias.select("column_name", F.col("vector").alias("_bias")), "column_name", "left"), F.col("_bias")
    if position_vectors is not None:
        at = position_vectors.select((F.col("position") - 1).alias("position"), F.col("vector").alias("_place"))
        places, place = places.join(at, "position", "left"), F.col("_place")
    added = small_side(places.select("position", bias.alias("_bias"), place.alias("_place")))  # one row per column

    def plus(vector: Column, more: Column) -> Column:
        return F.when(more.isNull(), vector).otherwise(F.zip_with(vector, more, lambda a, b: a + b))

    vector = plus(F.when(F.col("missing"), F.col("vector")).otherwise(plus(F.col("vector"), F.col("_bias"))), F.col("_place"))
    placed = cells.join(added, "position").groupBy(id_col).agg(F.array_sort(F.collect_list(F.struct("position", vector.alias("vector")))).alias("_v"))
    return placed.select(id_col, F.transform("_v", lambda v: v["vector"]).alias("vectors"))
