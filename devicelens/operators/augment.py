"""Row augmentation on token tables: mixup, cutmix and missing-value noise.

A row's partner comes from a seeded permutation inside hash blocks: rows are
hashed into blocks, ranked twice within their block under two different hash
tags, and joined on (block, rank). Every row is a partner exactly once and the
permutation does not depend on partitioning. Blocks keep each ranking task small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devicelens import presets
from devicelens.functions.hashing import seeded_hash, seeded_uniform
from devicelens.operators.sampling import rank_within_groups

PID = presets.PACKET_ID


def partner_permutation(
    rows: DataFrame,
    id_col: str = PID,
    seed: int = presets.SEED,
    block_rows: int = 4096,
) -> DataFrame:
    """``(id, partner_id, block)``: a seeded permutation of the rows within hash blocks."""
    n = rows.select(id_col).count()
    n_blocks = max(1, n // block_rows)
    keyed = rows.select(id_col).withColumn(
        "_pb", F.pmod(seeded_hash(seed, "partner-block", id_col), F.lit(n_blocks))
    )
    own = rank_within_groups(keyed, ["_pb"], id_col, seed, "partner-own", "_r")
    other = rank_within_groups(keyed, ["_pb"], id_col, seed, "partner-other", "_r").select(
        "_pb", "_r", F.col(id_col).alias("partner_id")
    )
    return own.join(other, ["_pb", "_r"]).select(id_col, "partner_id", F.col("_pb").cast("long").alias("block"))


def _blend(a: Column, b: Column, lam: float) -> Column:
    return F.zip_with(a, b, lambda x, y: F.lit(lam) * x + F.lit(1.0 - lam) * y)


def mixup(
    rows: DataFrame,
    lam: float = 1.0,
    seed: int = presets.SEED,
    token_col: str = "tokens",
    vec_col: str = "embedding",
    label_col: str = "device_class",
) -> DataFrame:
    """lam * row + (1 - lam) * partner for tokens and embedding; both labels returned."""
    base = rows.filter(F.col(vec_col).isNotNull()).select(
        PID,
        F.col(token_col).cast("array<array<double>>").alias("_t"),
        F.col(vec_col).cast("array<double>").alias("_e"),
        F.col(label_col).alias("_y"),
    )
    pairs = partner_permutation(base, PID, seed)
    partner = base.select(
        F.col(PID).alias("partner_id"),
        F.col("_t").alias("_pt"),
        F.col("_e").alias("_pe"),
        F.col("_y").alias("partner_class"),
    )
    joined = base.join(pairs, PID).join(partner, "partner_id")
    return joined.select(
        PID,
        "partner_id",
        F.zip_with("_t", "_pt", lambda a, b: _blend(a, b, lam)).alias("tokens"),
        _blend(F.col("_e"), F.col("_pe"), lam).alias("embedding"),
        F.col("_y").alias("device_class"),
        "partner_class",
    )


def cutmix(
    rows: DataFrame, lam: float = 0.1, seed: int = presets.SEED, token_col: str = "tokens"
) -> DataFrame:
    """Each token vector takes the partner's with probability lam; labels untouched."""
    base = rows.select(PID, F.col(token_col).alias("_t"))
    pairs = partner_permutation(base, PID, seed)
    partner = base.select(F.col(PID).alias("partner_id"), F.col("_t").alias("_pt"))
    joined = base.join(pairs, PID).join(partner, "partner_id")
    take = F.transform(
        "_t",
        lambda _, i: seeded_uniform(seed, "cutmix", F.concat_ws(":", F.col(PID).cast("string"), i.cast("string"))) < lam,
    )
    return joined.withColumn("_take", take).select(
        PID,
        "partner_id",
        F.transform("_t", lambda t, i: F.when(F.element_at("_take", i + 1), F.element_at("_pt", i + 1)).otherwise(t)).alias("tokens"),
        F.aggregate("_take", F.lit(0), lambda acc, b: acc + b.cast("int")).alias("swapped"),
    )


def missing_noise(
    rows: DataFrame, lam: float = 0.1, seed: int = presets.SEED, token_col: str = "tokens"
) -> DataFrame:
    """Each token vector becomes all zeros with probability lam; returns the 0/1 kept mask."""
    zeroed = F.transform(
        token_col,
        lambda _, i: seeded_uniform(seed, "missing", F.concat_ws(":", F.col(PID).cast("string"), i.cast("string"))) < lam,
    )
    return rows.withColumn("_z", zeroed).select(
        PID,
        F.transform(
            token_col,
            lambda t, i: F.when(F.element_at("_z", i + 1), F.transform(t, lambda _: F.lit(0.0).cast("float"))).otherwise(t),
        ).alias("tokens"),
        F.transform("_z", lambda z: 1 - z.cast("int")).alias("mask"),
    )
