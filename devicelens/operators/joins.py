"""Join helpers that broadcast only sides of a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devicelens.sources.workspace import work_table

# Configuration tables (label maps, keyword rules, overrides) hold tens of rows; the
# bound keeps a misconfigured, huge "config" from being shipped to every executor.
MAX_BROADCAST_ROWS = 200_000


def small_side(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows.

    The size check is one cheap count over a configuration table. Beyond the bound
    the frame is returned unmarked and Spark plans a shuffle join (or AQE converts
    it at run time from measured sizes).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def small_table(df: DataFrame, purpose: str, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Write a table of one row per class or device once, then mark it for broadcast if it is small.

    Packets joined with it then stay where they are instead of moving to the task of
    their class or device, of which one may hold a third of them.
    """
    return small_side(work_table(df, purpose), max_rows)
