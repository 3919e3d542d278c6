"""Table profiles, feature reports and quick looks at a capture table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from devicelens import presets
from devicelens.operators.schema import ColumnRoles

_TYPE_NAMES = {
    T.StringType: "string",
    T.LongType: "long",
    T.IntegerType: "int",
    T.DoubleType: "double",
    T.FloatType: "float",
    T.TimestampType: "timestamp",
    T.TimestampNTZType: "timestamp",
    T.BooleanType: "boolean",
    T.DateType: "date",
}


def type_name(dtype: T.DataType) -> str:
    return _TYPE_NAMES.get(type(dtype), dtype.simpleString())


def _missing_aware_text(df: DataFrame, name: str) -> F.Column:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        c = F.when(~F.isnan(c), c)
    return c.cast("string")


def _columns_by_kind(df: DataFrame) -> dict:
    """Columns grouped by the value type their long form keeps (no text rendering of numbers)."""
    kinds: dict = {}
    for f in df.schema.fields:
        dt = f.dataType
        if isinstance(dt, (T.DoubleType, T.FloatType)):
            kind = "double"
        elif isinstance(dt, (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.BooleanType)):
            kind = "long"
        elif isinstance(dt, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            kind = "timestamp"
        else:
            kind = "string"
        kinds.setdefault(kind, []).append(f.name)
    return kinds


def _exact_column_stats(df: DataFrame, cols: list[str], kind: str) -> DataFrame:
    """Null count and distinct non-missing count per column, for columns of one value kind."""

    def value(c: str) -> F.Column:
        v = F.col(c)
        if kind == "double":
            v = F.when(~F.isnan(v), v.cast("double"))
        elif kind == "long":
            v = v.cast("long")
        elif kind == "timestamp":
            v = v.cast("string")
        return v

    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), value(c).alias("value")) for c in cols])
        ).alias("_kv")
    ).select("_kv.*")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    return per_value.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("_n")).otherwise(0)).alias("null_count"),
        F.count("value").alias("distinct_count"),
    )


def table_profile(df: DataFrame, exact: bool = True) -> DataFrame:
    """Per column: type, null count (NaN counts as null) and distinct non-missing values.

    Exact mode unpivots to ``(column, value)`` and counts per pair with map-side
    combine, so repeated values shrink before the shuffle. ``exact=False`` uses one
    wide aggregate of HyperLogLog sketches instead (about 1% error).
    """
    names = df.columns
    total_rows = df.select(F.count(F.lit(1))).scalar()
    if exact:
        stats = None
        for kind, cols in _columns_by_kind(df).items():
            part = _exact_column_stats(df, cols, kind)
            stats = part if stats is None else stats.unionByName(part)
    else:
        row = df.agg(
            *[F.count_if(_missing_aware_text(df, c).isNull()).alias(f"n{i}") for i, c in enumerate(names)],
            *[F.approx_count_distinct(_missing_aware_text(df, c)).alias(f"d{i}") for i, c in enumerate(names)],
        )
        stats = row.select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(c).alias("column_name"),
                            F.col(f"n{i}").cast("long").alias("null_count"),
                            F.col(f"d{i}").cast("long").alias("distinct_count"),
                        )
                        for i, c in enumerate(names)
                    ]
                )
            ).alias("_s")
        ).select("_s.*")
    meta = df.sparkSession.createDataFrame(
        [(c, i, type_name(df.schema[c].dataType)) for i, c in enumerate(names)],
        "column_name string, position int, data_type string",
    )
    return meta.join(stats, "column_name", "left").select(
        "column_name",
        "position",
        "data_type",
        F.coalesce(F.col("null_count"), F.lit(0)).cast("long").alias("null_count"),
        F.coalesce(F.col("distinct_count"), F.lit(0)).cast("long").alias("distinct_count"),
        total_rows.alias("table_rows"),
        F.lit(len(names)).alias("table_columns"),
    )


def feature_report(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Profile joined to each column's role, feature position and cardinality flag."""
    prof = table_profile(df)
    feat_pos = {c: i for i, c in enumerate(roles.features)}
    meta = df.sparkSession.createDataFrame(
        [
            (
                c,
                roles.role_of(c),
                feat_pos.get(c),
                bool(roles.listed.get(c, ("excluded", False))[1]),
            )
            for c in df.columns
        ],
        "column_name string, role string, feature_index int, high_cardinality boolean",
    )
    return prof.join(meta, "column_name").select(
        "column_name", "position", "data_type", "null_count", "distinct_count",
        "role", "feature_index", "high_cardinality",
    )


def head_sample(
    packets: DataFrame, n: int, order=("capture_file", "file_row"), id_col: str = presets.PACKET_ID
) -> DataFrame:
    """The first ``n`` distinct packets in file order, numbered from 1 (a top-n, not a scan)."""
    rows = packets.select(id_col, *order).distinct()
    top = rows.orderBy(*order, id_col).limit(n)
    w = Window.orderBy(*order, id_col)
    return top.select(F.row_number().over(w).cast("long").alias("row_number"), id_col, *order)


def head_per_file(
    packets: DataFrame, n: int, file_col: str = "capture_file", row_col: str = "file_row",
    id_col: str = presets.PACKET_ID,
) -> DataFrame:
    """The ``n`` first rows of every file by row index (distinct packets).

    The per-file ``row_number() <= n`` filter is planned as a window group limit,
    so each task keeps at most ``n`` rows per file before the shuffle.
    """
    rows = packets.select(file_col, row_col, id_col).distinct()
    w = Window.partitionBy(file_col).orderBy(row_col, id_col)
    return (
        rows.withColumn("_r", F.row_number().over(w))
        .filter(F.col("_r") <= n)
        .select(file_col, row_col, id_col)
    )


def file_manifest(
    packets: DataFrame, file_col: str = "capture_file", hints=presets.MANIFEST_COLUMN_HINTS
) -> DataFrame:
    """Per file: stored rows, column count, candidate device columns and an export-size estimate."""
    device_columns = [c for c in packets.columns if any(h in c.lower() for h in hints)]
    line = F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in packets.columns])
    return packets.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.octet_length(line) + 1).cast("long").alias("bytes"),
    ).select(
        file_col,
        "rows",
        F.lit(len(packets.columns)).alias("columns"),
        F.array(*[F.lit(c) for c in device_columns]).cast("array<string>").alias("device_columns"),
        "bytes",
    )
