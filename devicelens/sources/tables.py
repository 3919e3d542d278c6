"""Access to the packet table and its rule/config tables stored as parquet."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` (a file or a folder of parquet parts)."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


@dataclass
class PacketTables:
    """Lazily loaded tables of one capture data set.

    ``packets`` is the large, growing table; ``device_labels``, ``category_keywords``,
    ``category_overrides``, ``role_lists`` and ``feature_bins`` are small fixed
    configuration tables; ``predictions`` and ``encoded_rows`` are model outputs.
    """

    spark: SparkSession
    base_dir: str
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]

    @property
    def packets(self) -> DataFrame:
        return self.table("packets")

    @property
    def device_labels(self) -> DataFrame:
        return self.table("device_labels")

    @property
    def category_keywords(self) -> DataFrame:
        return self.table("category_keywords")

    @property
    def category_overrides(self) -> DataFrame:
        return self.table("category_overrides")

    @property
    def role_lists(self) -> DataFrame:
        return self.table("role_lists")

    @property
    def feature_bins(self) -> DataFrame:
        return self.table("feature_bins")

    @property
    def predictions(self) -> DataFrame:
        return self.table("predictions")

    @property
    def encoded_rows(self) -> DataFrame:
        return self.table("encoded_rows")
