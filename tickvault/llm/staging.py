"""Intermediate tables in the shared checkpoint folder.

A staged table cuts the lineage: an executor lost later costs a re-read of
these files, not a re-run of what made them.  The files stay as long as a
result may still read them; they lie under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickvault.sources.workspace import new_run_folder

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession, limit: int = 1 << 20) -> Iterator[None]:
    """Python tasks of jobs run inside get about ``limit`` bytes of rows at a time.

    Spark's own batches go by row count, and ten thousand whole texts with what is made of
    them take hundreds of megabytes in every worker."""
    before = spark.conf.get(BATCH_BYTES, None)
    spark.conf.set(BATCH_BYTES, str(limit))
    try:
        yield
    finally:
        spark.conf.unset(BATCH_BYTES) if before is None else spark.conf.set(BATCH_BYTES, before)


def staged(df: DataFrame, label: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as Parquet to shared storage and return a reader of it."""
    path = new_run_folder(df.sparkSession, label)
    df.write.mode("error").option("compression", "zstd").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def for_workers(df: DataFrame) -> DataFrame:
    """``df``, after making sure that Python workers can import this package.

    Workers of a local session find it where this process found it; on a cluster
    it has to be installed on the executors or sent with the job.
    """
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    environment = df.sparkSession.sparkContext.environment
    known = environment.get("PYTHONPATH", "").split(os.pathsep)
    if root not in known:
        environment["PYTHONPATH"] = os.pathsep.join([root, *filter(None, known)])
    return df
