"""Streaming counts per device and per (device, day), and streaming cleaning / scoring.

Repeated packets are removed with Spark's streaming deduplication on ``packet_id``
(state kept in the checkpointed state store, so copies in different batches count
once). No watermark is set: late rows must still count in their own day, however
late. Aggregates run in complete mode over the small (device, day) state and
each trigger writes a full snapshot of the result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devicelens import presets
from devicelens.operators.labels import distinct_packets
from devicelens.sources.workspace import path_exists

PID = presets.PACKET_ID


def _snapshot_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def run_available(stream_writer, checkpoint_path: str):
    query = stream_writer.option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def daily_device_counts(stream: DataFrame, device_col: str = presets.DEVICE_COLUMN) -> DataFrame:
    """Streaming distinct packets per (device, calendar day of frame_time)."""
    return (
        stream.select(PID, device_col, "frame_time")
        .filter(F.col(PID).isNotNull())
        .dropDuplicates([PID])
        .filter(F.col(device_col).isNotNull())
        .groupBy(F.col(device_col).alias("device"), F.to_date("frame_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("packets"))
    )


def device_totals(stream: DataFrame, device_col: str = presets.DEVICE_COLUMN) -> DataFrame:
    """Streaming distinct packets per device, the null device kept as its own group."""
    return (
        stream.select(PID, device_col)
        .filter(F.col(PID).isNotNull())
        .dropDuplicates([PID])
        .groupBy(F.col(device_col).alias("device"))
        .agg(F.count(F.lit(1)).alias("packets"))
    )


def write_daily_counts(stream: DataFrame, table_path: str, checkpoint_path: str):
    agg = daily_device_counts(stream)
    return run_available(
        agg.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(table_path)), checkpoint_path
    )


def write_entity_distribution(stream: DataFrame, table_path: str, checkpoint_path: str):
    """Snapshot of packets and percentage per device; null devices count in the total."""

    def write(batch: DataFrame, batch_id: int) -> None:
        total = batch.select(F.sum("packets")).scalar()
        out = batch.filter(F.col("device").isNotNull()).select(
            "device", "packets", F.round(F.lit(100.0) * F.col("packets") / total, 2).alias("percentage")
        )
        out.write.mode("overwrite").parquet(table_path)

    agg = device_totals(stream)
    return run_available(agg.writeStream.outputMode("complete").foreachBatch(write), checkpoint_path)


def write_clean_stream(stream: DataFrame, cleaner, table_path: str, checkpoint_path: str):
    """Deduplicated, cleaned rows appended to a parquet table (exactly-once file sink)."""
    cleaned = cleaner(stream.dropDuplicates([PID]))
    return run_available(
        cleaned.writeStream.format("parquet").outputMode("append").option("path", table_path),
        checkpoint_path,
    )


def write_scored_stream(stream: DataFrame, scorer, table_path: str, checkpoint_path: str):
    """Score each micro-batch with a fixed model; packets already scored are skipped."""
    spark = stream.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        scored = scorer(distinct_packets(batch))
        if path_exists(spark, table_path):
            scored = scored.join(spark.read.parquet(table_path).select(PID), PID, "left_anti")
        scored.write.mode("append").parquet(table_path)

    return run_available(stream.writeStream.foreachBatch(write), checkpoint_path)
