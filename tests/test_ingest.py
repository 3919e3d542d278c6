"""Merging and ingesting packet batches: quarantine, restarts and merges that break off."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from devicelens.streaming import ingest

COLUMNS = ["packet_id", "capture_file", "file_row", "frame_time"]


def packets(spark, first, last):
    return spark.range(first, last).select(
        F.col("id").alias("packet_id"), F.lit("a").alias("capture_file"), F.col("id").alias("file_row"), F.lit("2031-03-02").cast("timestamp").alias("frame_time")
    )


def test_files_with_other_types_go_to_quarantine_and_restarts_add_nothing(spark, tmp_path):
    source, table, bad = f"{tmp_path}/in", f"{tmp_path}/table", f"{tmp_path}/bad"

    def run(*batches):
        for b in batches:
            b.coalesce(1).write.mode("append").parquet(source)
        ingest.ingest_files(spark, source, table, bad, f"{tmp_path}/state", COLUMNS)

    run(packets(spark, 0, 30), packets(spark, 0, 9).withColumn("packet_id", F.lit("text")), packets(spark, 0, 7).drop("file_row"))
    run(packets(spark, 20, 50))
    run()
    found = ingest.read_packet_table(spark, table, COLUMNS)
    assert found.dtypes == packets(spark, 0, 1).dtypes
    assert sorted(r["packet_id"] for r in found.collect()) == list(range(50))
    assert sorted(spark.read.parquet(str(p)).count() for p in (tmp_path / "bad").glob("batch_*/file_*")) == [7, 9]


def test_a_file_that_changes_an_optional_column_leaves_the_table_readable(spark, tmp_path):
    source, table, bad = f"{tmp_path}/in", f"{tmp_path}/table", f"{tmp_path}/bad"
    columns = [*COLUMNS, "ttl"]
    for first, ttl in ((0, F.lit("64")), (10, F.lit(64)), (20, F.lit("32"))):
        packets(spark, first, first + 10).withColumn("ttl", ttl).coalesce(1).write.mode("append").parquet(source)
        ingest.ingest_files(spark, source, table, bad, f"{tmp_path}/state", columns)
    found = ingest.read_packet_table(spark, table, columns)
    assert dict(found.dtypes)["ttl"] == "string"
    assert sorted((r["packet_id"], r["ttl"]) for r in found.collect()) == [(i, "64" if i < 10 else "32") for i in (*range(10), *range(20, 30))]
    assert [r["ttl"] for r in spark.read.parquet(f"{bad}/batch_1/file_0").collect()] == [64] * 10


def test_files_that_arrive_together_are_merged_at_once_and_quarantined_one_by_one(spark, tmp_path):
    source, table, bad = f"{tmp_path}/in", f"{tmp_path}/table", f"{tmp_path}/bad"
    packets(spark, 0, 40).repartition(4).write.parquet(source)
    nameless = packets(spark, 40, 45).withColumn("capture_file", F.lit(None).cast("string"))
    for other in (nameless, packets(spark, 50, 56).withColumn("file_row", F.lit("text"))):
        other.coalesce(1).write.mode("append").parquet(source)
    query = ingest.ingest_files(spark, source, table, bad, f"{tmp_path}/state", COLUMNS, files_per_batch=10)
    assert query.lastProgress["batchId"] == 0
    assert len(list((tmp_path / "table").glob("batch=*"))) == 1
    assert sorted(r["packet_id"] for r in ingest.read_packet_table(spark, table, COLUMNS).collect()) == list(range(40))
    assert sorted(spark.read.parquet(str(p)).count() for p in (tmp_path / "bad").glob("batch_*/file_*")) == [5, 6]


def test_a_merge_that_breaks_off_leaves_the_table_as_it_was(spark, tmp_path, monkeypatch):
    table = f"{tmp_path}/table"
    ingest.merge_new_rows(spark, packets(spark, 0, 10), table, COLUMNS)

    def stop(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as m:
        m.setattr(ingest, "publish_folder", stop)
        with pytest.raises(OSError, match="made up"):
            ingest.merge_new_rows(spark, packets(spark, 5, 20), table, COLUMNS)
    assert ingest.read_packet_table(spark, table, COLUMNS).count() == 10
    ingest.merge_new_rows(spark, packets(spark, 5, 20), table, COLUMNS)
    assert ingest.read_packet_table(spark, table, COLUMNS).count() == 20
