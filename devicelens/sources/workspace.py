"""Shared work folders for written tables, checkpoints and stream state.

On a cluster every intermediate table must live in shared storage that survives the
loss of an executor. The cluster names that storage in ``spark.checkpoint.dir``; all
work folders are created below it. Only a local-mode session without that setting
gets a fresh local folder (as in tests).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set to a new local folder only in local mode."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for work tables"
        )
    root = tempfile.mkdtemp(prefix="devicelens-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (Arrow UDFs and grouped maps).

    Cluster deployments install the package on every node or pass it with
    ``--py-files``. A local session that does not list it gets the package zipped
    once per application and added with ``addPyFile``.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED or not sc.master.startswith("local"):
        return
    if "devicelens" in (spark.conf.get("spark.submit.pyFiles", "") or ""):
        _SHIPPED.add(key)
        return
    pkg_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    archive = os.path.join(tempfile.mkdtemp(prefix="devicelens-zip-"), "devicelens.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def work_table(df, purpose: str):
    """Write ``df`` as parquet to a new work folder and read it back.

    A lineage cut that survives executor loss, for intermediate tables that are read
    more than once.
    """
    spark = df.sparkSession
    path = work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _files(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as an object of its."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder; storage faults are raised, not taken for its absence."""
    files, target = _files(spark, path)
    return files.exists(target)


def publish_folder(spark: SparkSession, staged: str, path: str) -> None:
    """Give a finished folder its final name in one step."""
    files, source = _files(spark, staged)
    if not files.rename(source, _files(spark, path)[1]):
        raise OSError(f"could not rename {staged} to {path}")
