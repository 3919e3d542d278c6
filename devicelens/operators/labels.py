"""Labelling: exact device-name lookup, class support filter, attrition and class codes."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from devicelens import presets
from devicelens.operators.joins import small_side, small_table


def distinct_packets(packets: DataFrame, key: str = presets.PACKET_ID) -> DataFrame:
    """One row per packet id (re-delivered copies are identical rows).

    Whole rows are numbered within their id. Dropping duplicates on a table would instead aggregate each of its many
    columns by itself, which takes several times as long.
    """
    if packets.isStreaming:
        return packets.dropDuplicates([key])
    copy = F.row_number().over(Window.partitionBy(key).orderBy(key))
    return packets.withColumn("_copy", copy).filter(F.col("_copy") == 1).drop("_copy")


def map_labels(
    packets: DataFrame,
    device_labels: DataFrame,
    device_col: str = presets.DEVICE_COLUMN,
    label_col: str = "device_class",
) -> DataFrame:
    """Packets whose device name equals a label-map name exactly, with their class.

    The label map is a small configuration table joined by broadcast; copies of a
    packet are dropped after the join so that only mapped rows are shuffled.
    """
    if device_col not in packets.columns:
        raise ValueError(f"label source column {device_col!r} is missing")
    labels = small_side(
        device_labels.select(
            F.col("device_name").alias(device_col), F.col("device_class").alias(label_col)
        )
    )
    return distinct_packets(packets.join(labels, device_col, "inner"))


def class_counts(labelled: DataFrame, label_col: str = "device_class") -> DataFrame:
    return labelled.groupBy(label_col).agg(F.count(F.lit(1)).alias("packets"))


def supported_classes(
    labelled: DataFrame,
    min_support: int = presets.MIN_CLASS_SUPPORT,
    label_col: str = "device_class",
    require: bool = True,
) -> DataFrame:
    """Classes with at least ``min_support`` labelled packets; fails if none remains."""
    kept = class_counts(labelled, label_col).filter(F.col("packets") >= min_support)
    if require and kept.isEmpty():
        raise ValueError(f"no class has at least {min_support} labelled packets")
    return kept


def fit_rows(
    packets: DataFrame,
    device_labels: DataFrame,
    min_support: int = presets.MIN_CLASS_SUPPORT,
    device_col: str = presets.DEVICE_COLUMN,
    label_col: str = "device_class",
    require: bool = False,
) -> DataFrame:
    """Labelled, distinct packets of supported classes: the rows every fit sees.

    The support is counted once, and packets are filtered by the short list of kept classes.
    """
    labelled = map_labels(packets, device_labels, device_col, label_col)
    kept = small_table(supported_classes(labelled, min_support, label_col, require=False), "kept-classes")
    if require and kept.isEmpty():
        raise ValueError(f"no class has at least {min_support} labelled packets")
    return labelled.join(kept.select(label_col), label_col, "left_semi")


def filter_attrition(
    packets: DataFrame,
    device_labels: DataFrame,
    min_support: int = presets.MIN_CLASS_SUPPORT,
    device_col: str = presets.DEVICE_COLUMN,
) -> DataFrame:
    """Packets lost to the label map, lost to the support filter, and kept (one row)."""
    labels = small_side(
        device_labels.select(F.col("device_name").alias(device_col), "device_class")
    )
    per_packet = (
        packets.select(presets.PACKET_ID, device_col)
        .dropDuplicates([presets.PACKET_ID])
        .join(labels, device_col, "left")
    )
    counts = class_counts(per_packet)
    mapped = F.col("device_class").isNotNull()
    out = counts.agg(
        F.coalesce(F.sum("packets"), F.lit(0)).alias("input_rows"),
        F.coalesce(F.sum(F.when(~mapped, F.col("packets"))), F.lit(0)).alias("lost_unmapped"),
        F.coalesce(F.sum(F.when(mapped & (F.col("packets") < min_support), F.col("packets"))), F.lit(0)).alias("lost_rare"),
    )
    return out.select(
        "input_rows",
        "lost_unmapped",
        "lost_rare",
        (F.col("input_rows") - F.col("lost_unmapped") - F.col("lost_rare")).alias("kept"),
    )


def class_distribution(fit: DataFrame, label_col: str = "device_class") -> DataFrame:
    """Rows per kept class, share of all kept rows, number of kept classes."""
    counts = class_counts(fit, label_col)
    totals = counts.agg(F.sum("packets").alias("t"), F.count(F.lit(1)).alias("k"))
    return counts.select(
        label_col,
        "packets",
        (F.lit(100.0) * F.col("packets") / totals.select("t").scalar()).alias("percentage"),
        totals.select(F.col("k").cast("int")).scalar().alias("classes"),
    )


def encode_label(device_labels: DataFrame, label_col: str = "device_class") -> DataFrame:
    """Class codes 0..K-1 in code-point order of the distinct class names.

    The label map is configuration (tens of classes), so a single ordered window
    over its distinct classes is bounded.
    """
    classes = device_labels.select(label_col).distinct()
    w = Window.orderBy(F.col(label_col).cast("binary"))
    return classes.select(
        label_col, (F.row_number().over(w) - 1).cast("int").alias("code")
    )


def attach_labels(
    packets: DataFrame, device_labels: DataFrame, device_col: str = presets.DEVICE_COLUMN
) -> DataFrame:
    """Each mapped packet's feature row with its label appended as ``target``."""
    labelled = map_labels(packets, device_labels, device_col, "target")
    return labelled.select(presets.PACKET_ID, device_col, "target")


def comparable_name(name: Column) -> Column:
    """Canonically composed, lower-cased and stripped of white space of any kind at both ends."""

    @F.pandas_udf("string")
    def comparable(names: pd.Series) -> pd.Series:
        return names.map(lambda x: x if x is None else unicodedata.normalize("NFC", unicodedata.normalize("NFC", x).lower()).strip())

    return comparable(name)


def reconcile_device_names(
    packets: DataFrame, device_labels: DataFrame, device_col: str = presets.DEVICE_COLUMN
) -> DataFrame:
    """Devices that the exact lookup misses, with the class of the listed names that are alike.

    Only the distinct device names are compared. A class is suggested if all alike names agree on it.
    """
    known = device_labels.select(F.col("device_name").alias("device"))
    counts = packets.filter(F.col(device_col).isNotNull()).select(F.col(device_col).alias("device"), presets.PACKET_ID).distinct()
    counts = counts.groupBy("device").agg(F.count(F.lit(1)).alias("packets")).join(small_side(known), "device", "left_anti")
    alike = device_labels.select(comparable_name(F.col("device_name")).alias("name"), "device_name", "device_class")
    alike = alike.groupBy("name").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count_distinct("device_class").alias("classes"),
        F.min("device_class").alias("device_class"),
        F.min("device_name").alias("device_name"),
    )
    found = counts.withColumn("name", comparable_name(F.col("device"))).join(alike, "name", "left")
    return found.select(
        "device",
        "packets",
        F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"),
        *[F.when(F.col("classes") == 1, F.col(c)).alias(c) for c in ("device_class", "device_name")],
    )
