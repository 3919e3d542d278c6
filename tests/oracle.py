"""Compare a Spark result with DuckDB reference SQL over the same parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np


TABLES = (
    "packets", "device_labels", "category_keywords", "category_overrides", "role_lists",
    "feature_bins", "predictions", "encoded_rows",
)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (float, np.floating)):
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(float(v), digits) + 0.0
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows_of(records, columns, digits):
    out = [tuple(_norm(r[c], digits) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def compare(spark_df, sql: str, base_dir: str, digits: int = 6) -> tuple[list, list]:
    cols = spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.collect()], cols, digits)
    con = duck(base_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want_records = [dict(zip(names, row)) for row in res.fetchall()]
    want = rows_of(want_records, cols, digits)
    return got, want


def assert_same(spark_df, sql: str, base_dir: str, digits: int = 6) -> None:
    got, want = compare(spark_df, sql, base_dir, digits)
    assert len(got) == len(want), f"{len(got)} rows, reference has {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"row differs:\n spark {g}\n   sql {w}"


