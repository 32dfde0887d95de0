"""Every version of every stored row, for backtests without hindsight.

A version is what one feed batch made of a key.  Versions are only ever added: a later
batch appends its own files and rewrites none, whatever order batches arrive in.  Until
when a version held follows from the key's next one when the table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StructField, StructType, TimestampType

from tickvault.schemas import BUCKET, PERIOD, SeriesKind
from tickvault.sources.layout import Layout
from tickvault.sources.parquet_store import empty_frame
from tickvault.sources.workspace import path_exists


class VersionHistory:
    """A table of versions under ``path``, partitioned like the data table."""

    def __init__(self, spark: SparkSession, path: str, kind: SeriesKind, layout: Layout):
        self.spark, self.path, self.kind, self.layout = spark, path, kind, layout
        self.schema = StructType(
            [
                *kind.schema.fields,
                StructField("known_from", LongType()),
                StructField("seq", LongType()),
                StructField("received_at", TimestampType()),
                StructField(BUCKET, IntegerType()),
                StructField(PERIOD, DateType()),
            ]
        )

    def extend(self, messages: DataFrame) -> None:
        """Add the versions of accepted messages in stored columns, with ``batch_id``,
        ``seq`` and ``received_at``.  Rows without a batch were known from the start.

        A batch may come in parts or again: its last message per key counts.
        """
        versions = self._last(messages.withColumnRenamed("batch_id", "known_from"))
        laid = self.layout.with_partition_columns(self.kind, versions).select(*self.schema.names)
        laid.sortWithinPartitions(*self.layout.sort_columns(self.kind)).write.mode("append").partitionBy(BUCKET, PERIOD).parquet(self.path)

    def _last(self, versions: DataFrame) -> DataFrame:
        columns = ["seq", "received_at", *self.kind.value_columns]
        last = versions.groupBy(*self.kind.key, "known_from").agg(F.max(F.struct(*columns)).alias("last"))
        return last.select(*self.kind.key, "known_from", "last.*")

    def _read(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return empty_frame(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def versions(self) -> DataFrame:
        """One row per key and version: the stored columns, ``known_from`` (the batch that
        brought it, null if it was there before), ``received_at``, and ``known_until``, the
        batch of the next version, null for the current one."""
        following = F.lead("known_from").over(Window.partitionBy(*self.kind.key).orderBy(F.asc_nulls_first("known_from")))
        return self._last(self._read()).withColumn("known_until", following).drop("seq")

    def as_known(self, batch_id: int) -> DataFrame:
        """The store as it was once all batches up to ``batch_id`` had been saved."""
        known = self._read().where(F.col("known_from").isNull() | (F.col("known_from") <= batch_id))
        last = known.groupBy(*self.kind.key).agg(F.max(F.struct("known_from", "seq", "received_at", *self.kind.value_columns)).alias("last"))
        return last.select(*self.kind.key, "last.*").select(*self.kind.column_names)
