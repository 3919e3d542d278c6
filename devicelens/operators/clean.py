"""Cleaning of raw capture fields: blanks, flags, versions, text numerics, masks.

All are single projections (one ``select``), so they fuse into whole-stage codegen and
work unchanged on streaming frames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from devicelens import presets
from devicelens.functions.text import (
    blank_to_null as blank_expr,
    canonical_version,
    coerce_flag,
    nan_to_null,
    parse_decimal,
)


def numeric_expr(df: DataFrame, column: str) -> Column:
    """Double value of a numeric feature: text parsed leniently, NaN as null."""
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.StringType):
        return parse_decimal(column)
    return nan_to_null(F.col(column).cast("double"))


def categorical_expr(
    column: str,
    flag_columns=presets.FLAG_COLUMNS,
    version_column: str | None = presets.VERSION_COLUMN,
) -> Column:
    """Categorical cell as text: blanks null; flags coerced to 0/1; version canonical."""
    if column in flag_columns:
        return coerce_flag(column).cast("string")
    if column == version_column:
        return canonical_version(column, presets.VERSION_SENTINEL)
    return blank_expr(F.col(column).cast("string"))


def blank_to_null(df: DataFrame, columns: list[str], keep=("packet_id",)) -> DataFrame:
    """Blank text cells of ``columns`` become null; ``keep`` columns pass through."""
    return df.select(*keep, *[blank_expr(F.col(c)).alias(c) for c in columns])


def coerce_flags(df: DataFrame, columns=presets.FLAG_COLUMNS, keep=("packet_id",)) -> DataFrame:
    return df.select(*keep, *[coerce_flag(c).alias(c) for c in columns])


def sentinel_category(
    df: DataFrame, column: str = presets.VERSION_COLUMN, keep=("packet_id",)
) -> DataFrame:
    return df.select(*keep, canonical_version(column, presets.VERSION_SENTINEL).alias(column))


def coerce_numeric(df: DataFrame, columns: list[str], keep=("packet_id",)) -> DataFrame:
    """Every listed numeric to double in one projection."""
    return df.select(*keep, *[numeric_expr(df, c).alias(c) for c in columns])


def protocol_expr(df: DataFrame, tcp: str = "l4_tcp", udp: str = "l4_udp") -> Column:
    if tcp not in df.columns or udp not in df.columns:
        return F.lit("Unknown")
    return (
        F.when(coerce_flag(tcp) == 1, "TCP")
        .when(coerce_flag(udp) == 1, "UDP")
        .otherwise("Other")
    )


def derive_protocol(df: DataFrame, keep=("packet_id",)) -> DataFrame:
    return df.select(*keep, protocol_expr(df).alias("protocol"))


def drop_blank_or_zero(
    df: DataFrame, column: str = presets.TCP_WINDOW_COLUMN, keep=("packet_id",)
) -> DataFrame:
    """Drop rows whose value is 0 (a single space counts as 0); missing values stay."""
    raw = F.col(column).cast("string")
    value = F.when(raw == " ", F.lit(0.0)).otherwise(numeric_expr(df, column))
    return (
        df.select(*keep, value.alias(column))
        .filter(~F.col(column).eqNullSafe(0.0))
    )


def fill_missing_category(
    df: DataFrame, columns: list[str], token: str = presets.MISSING_TOKEN, keep=("packet_id",)
) -> DataFrame:
    """Blank-cleaned categoricals with null replaced by ``token``."""
    return df.select(
        *keep, *[F.coalesce(blank_expr(F.col(c)), F.lit(token)).alias(c) for c in columns]
    )


def clean_categoricals(df: DataFrame, columns: list[str]) -> list[Column]:
    """Cleaned text expressions of the categoricals (null stays null)."""
    return [categorical_expr(c).alias(c) for c in columns]


def observed_mask_expr(df: DataFrame, categorical: list[str], numeric: list[str]) -> Column:
    """0/1 per feature: categorical present after blank cleaning, numeric after parsing."""
    bits = [blank_expr(F.col(c)).isNotNull().cast("int") for c in categorical]
    bits += [numeric_expr(df, c).isNotNull().cast("int") for c in numeric]
    return F.array(*bits)


def holdout_mask_expr(n_features: int) -> Column:
    """All-ones mask of ``n_features`` entries with the last one hidden (0)."""
    return F.array(*[F.lit(1 if i < n_features - 1 else 0) for i in range(n_features)])


def clean_capture_fields(df: DataFrame, categorical: list[str], text_numeric: list[str]) -> DataFrame:
    """Cleaned capture fields: categoricals (flags as int, version canonical, blanks null)
    and the text-typed numerics parsed to double."""
    cats = []
    for c in categorical:
        if c in presets.FLAG_COLUMNS:
            cats.append(coerce_flag(c).alias(c))
        else:
            cats.append(categorical_expr(c).alias(c))
    return df.select(
        presets.PACKET_ID, *cats, *[numeric_expr(df, c).alias(c) for c in text_numeric]
    )


def text_numeric_columns(df: DataFrame, numeric: list[str]) -> list[str]:
    """Numeric features stored as text in ``df``."""
    return [c for c in numeric if isinstance(df.schema[c].dataType, T.StringType)]
