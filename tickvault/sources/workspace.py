"""Shared scratch space for intermediate tables.

Intermediate results that feed several later steps (the batch side of an
upsert, a new overview before it replaces the old one) are written as Parquet
tables under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``,
and read back.  That cuts the lineage, lets an executor loss recompute from the
written files instead of the original input, and gives the planner true sizes
for its join choices.

Only in local mode, where the setting is often absent, a folder is made for it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up first when running locally
    without one."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if folder:
        return folder
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickvault-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared checkpoint folder."""
    return f"{shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


class Staging:
    """Parquet tables written for one operation and removed when it ends."""

    def __init__(self, spark: SparkSession, label: str = "staging"):
        self.spark = spark
        self.root = new_run_folder(spark, label)
        self._made: list[str] = []

    def put(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}-{len(self._made)}"
        df.write.mode("error").parquet(path)
        self._made.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def close(self) -> None:
        """Remove the folder this object made; nothing else is touched."""
        if self._made:
            _delete_path(self.spark, self.root)
        self._made = []

    def __enter__(self) -> "Staging":
        return self

    def __exit__(self, *exc) -> None:
        self.close()


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(conf), jpath


def _delete_path(spark: SparkSession, path: str) -> None:
    fs, jpath = _hadoop_fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Total bytes under ``path`` (0 when absent), from file system metadata."""
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return 0
    return int(fs.getContentSummary(jpath).getLength())
