"""Profiling and quick-look jobs over the packet table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from devicelens.operators import clean, labels, numerics, profile, schema
from devicelens.sources.tables import PacketTables


def table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type, nulls and distinct values of every packets column."""
    return profile.table_profile(PacketTables(spark, base_dir).packets).drop("position")


def build_feature_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile of every column joined to its role and feature position."""
    t = PacketTables(spark, base_dir)
    return profile.feature_report(t.packets, schema.roles_for(t.packets, t.role_lists))


def head_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 5,000 distinct packets in file order."""
    return profile.head_sample(PacketTables(spark, base_dir).packets, 5000)


def csv_head_per_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 1,000 packets of every capture file."""
    return profile.head_per_file(PacketTables(spark, base_dir).packets, 1000)


def file_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, columns and device columns per capture file."""
    return profile.file_manifest(PacketTables(spark, base_dir).packets)


def feature_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of every pair of numeric features, to leave redundant window statistics out of a model."""
    t = PacketTables(spark, base_dir)
    nums = list(schema.roles_for(t.packets, t.role_lists).numeric)
    return numerics.pairwise_correlations(clean.coerce_numeric(labels.distinct_packets(t.packets), nums), nums)


def feature_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each numeric feature of the latest week has moved from earlier traffic, to decide when to refit."""
    t = PacketTables(spark, base_dir)
    return numerics.feature_drift(t.packets, t.feature_bins)


# ---------------------------------------------------------------- reference SQL (DuckDB)

HEAD_SAMPLE_SQL = """
SELECT row_number() OVER (ORDER BY capture_file, file_row, packet_id) AS row_number, packet_id, capture_file, file_row
FROM (SELECT DISTINCT packet_id, capture_file, file_row FROM packets)
ORDER BY capture_file, file_row, packet_id LIMIT 5000
"""

CSV_HEAD_PER_FILE_SQL = """
SELECT capture_file, file_row, packet_id FROM (
    SELECT *, row_number() OVER (PARTITION BY capture_file ORDER BY file_row, packet_id) AS r
    FROM (SELECT DISTINCT packet_id, capture_file, file_row FROM packets)
) WHERE r <= 1000
"""
