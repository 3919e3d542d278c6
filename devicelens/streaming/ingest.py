"""Stream ingestion into a deduplicated packet table, and keyed batch merges.

The stream tells which files have arrived; each file is then read with the schema it
has, so that one with other types than the table's is found before its rows are read. Such
a file, or one with missing values in required columns, goes to quarantine whole. The others
that arrived with it are merged together: rows whose packet id the table lacks are written to
a folder of their own beside the table, which one rename adds to it. A merge that breaks off
leaves the table as it was, and one that is repeated adds nothing.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from devicelens import presets
from devicelens.operators.labels import distinct_packets
from devicelens.sources.workspace import path_exists, publish_folder

PID = presets.PACKET_ID

# Columns every capture batch must carry, with their types.
REQUIRED_COLUMNS = {
    "packet_id": T.LongType(),
    "capture_file": T.StringType(),
    "file_row": T.LongType(),
    "frame_time": None,  # any timestamp type
}


def has_required_columns(schema: T.StructType, required=REQUIRED_COLUMNS) -> bool:
    fields = {f.name: f.dataType for f in schema.fields}
    timestamps = (T.TimestampType, T.TimestampNTZType)
    return all(
        isinstance(fields.get(name), timestamps) if dtype is None else fields.get(name) == dtype
        for name, dtype in required.items()
    )


def batch_is_valid(batch: DataFrame, required=REQUIRED_COLUMNS) -> bool:
    """Required columns present with the right types and no null cell among them."""
    if not has_required_columns(batch.schema, required):
        return False
    nulls = batch.select(*[F.count_if(F.col(c).isNull()).alias(c) for c in required]).first()
    return all(v == 0 for v in nulls)


def sound_files(spark: SparkSession, files: dict[str, T.StructType], stored: T.StructType | None, columns: list[str], required=REQUIRED_COLUMNS) -> list[DataFrame]:
    """The rows of the files that belong in the table, one frame per schema; ``files`` is left with the others.

    A file belongs there if it has the required columns without a null, and no column of ``columns`` in another type
    than the table or an earlier file has. Files of one schema are checked together, and one by one only if that fails.
    """
    types = {f.name: f.dataType.simpleString() for f in stored or () if f.name in columns}
    alike: dict[str, list[str]] = {}
    for path, schema in files.items():
        alike.setdefault(schema.json(), []).append(path)
    sound = []
    for paths in alike.values():
        schema = files[paths[0]]
        own = {f.name: f.dataType.simpleString() for f in schema if f.name in columns}
        if not has_required_columns(schema, required) or any(types.get(c, kind) != kind for c, kind in own.items()):
            continue
        read = spark.read.schema(schema).parquet
        if not batch_is_valid(read(*paths), required):
            paths = [p for p in paths if len(paths) > 1 and batch_is_valid(read(p), required)]
        if paths:
            types |= own
            sound.append(read(*paths))
        for p in paths:
            del files[p]
    return sound


def merge_new_rows(spark: SparkSession, batch: DataFrame, table_path: str, columns: list[str]) -> None:
    """Add the rows whose packet id is not yet in the table, all of them or none."""
    fresh = distinct_packets(batch.select(*columns))
    if path_exists(spark, table_path):
        fresh = fresh.join(spark.read.parquet(table_path).select(PID), PID, "left_anti").select(*columns)
    name = uuid.uuid4().hex
    # Spark's readers pass over folders whose names begin with an underscore.
    staged = f"{table_path}/_staged/{name}"
    fresh.write.parquet(staged)
    publish_folder(spark, staged, f"{table_path}/batch={name}")


def read_packet_table(spark: SparkSession, table_path: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(table_path).select(*columns)


def ingest_files(
    spark: SparkSession,
    source_path: str,
    table_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    columns: list[str],
    required=REQUIRED_COLUMNS,
    files_per_batch: int = 1,
):
    """Ingest all parquet files that have arrived in ``source_path`` and return the finished query.

    Up to ``files_per_batch`` files are merged at a time; each of them is accepted or quarantined on its own.
    Rerunning with the same checkpoint resumes after the last committed batch.
    """
    arrivals = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .option("pathGlobFilter", "*.parquet")
        .option("maxFilesPerTrigger", files_per_batch)
        .load(source_path)
        .select("path")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = {r["path"]: spark.read.parquet(r["path"]).schema for r in batch.collect()}
        places = {path: i for i, path in enumerate(files)}
        stored = spark.read.parquet(table_path).schema if path_exists(spark, table_path) else None
        sound = sound_files(spark, files, stored, columns, required)
        for path in files:
            spark.read.parquet(path).write.mode("overwrite").parquet(f"{quarantine_path}/batch_{batch_id}/file_{places[path]}")
        if sound:
            rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sound)
            merge_new_rows(spark, rows, table_path, columns)

    query = (
        arrivals.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
