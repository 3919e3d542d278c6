"""Augmentation jobs over encoded packet rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicelens.operators import augment
from devicelens.sources.tables import PacketTables


def mixup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Blend every row with a seeded partner (weight 1.0, the identity blend)."""
    return augment.mixup(PacketTables(spark, base_dir).encoded_rows, lam=1.0)


def cutmix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Swap each token with the partner's with probability 0.1."""
    return augment.cutmix(PacketTables(spark, base_dir).encoded_rows, lam=0.1)


def missing_noise(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zero each token with probability 0.1 and return the mask."""
    return augment.missing_noise(PacketTables(spark, base_dir).encoded_rows, lam=0.1)


def partner_permutation(spark: SparkSession, base_dir: str) -> DataFrame:
    """The partner that mixup and cutmix blend each row with, and the block it is drawn from."""
    rows = PacketTables(spark, base_dir).encoded_rows
    parts = {"mixup": rows.filter(F.col("embedding").isNotNull()), "cutmix": rows}
    mixup, cutmix = (
        augment.partner_permutation(part).select(F.lit(name).alias("augmentation"), "packet_id", "partner_id", "block")
        for name, part in parts.items()
    )
    return mixup.unionAll(cutmix)
