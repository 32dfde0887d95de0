"""What it takes to undo a part of a feed batch.

A feed batch counts as a whole, but a stream may see it in parts.  When a later part
turns out to be invalid, the parts already stored have to go again, and each of their
keys returns to what it would hold without them.  Two tables keep what that takes:

* ``messages``: which messages a stream stored and in which series and period, without
  their values.  It is partitioned by ranges of ``batch_id``, so a rejected batch is
  looked up in its own range.
* ``superseded``: every row that lost its key to another message, from streams and
  from saves beside them: messages that were out of date on arrival, earlier batches
  within one save, and replaced rows.  Those that a feed replaced stay in the data files,
  and come here when their partition is written whole.  It is partitioned by the data's buckets and sorted by
  period and key, so a key is looked up in a small part of its bucket.

Most messages win, so little is written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StructField, StructType, TimestampType

from tickvault.schemas import BUCKET, BY_HAND, PERIOD, VERSION_COLUMNS, SeriesKind
from tickvault.sources.parquet_store import empty_frame
from tickvault.sources.workspace import path_exists

BATCHES_PER_SPAN = 1000


class FeedLog:
    """The two tables under ``path``; both only grow."""

    def __init__(self, spark: SparkSession, path: str, kind: SeriesKind):
        self.spark, self.kind = spark, kind
        self.messages_path, self.superseded_path = f"{path}/messages", f"{path}/superseded"
        series = [StructField(c, kind.schema[c].dataType) for c in kind.series]
        position = [StructField("batch_id", LongType()), StructField("seq", LongType())]
        self.message_schema = StructType(
            [*position, StructField("received_at", TimestampType()), *series, StructField(PERIOD, DateType()), StructField("span", LongType())]
        )
        self.superseded_schema = StructType(
            [*kind.stored_schema.fields, StructField(PERIOD, DateType()), StructField("logged_at", TimestampType()), StructField(BUCKET, IntegerType())]
        )

    def in_use(self) -> bool:
        """Whether a stream has ever stored a message here."""
        return path_exists(self.spark, self.messages_path)

    # --------------------------------------------------------------- messages
    def add_messages(self, messages: DataFrame) -> None:
        """Note accepted messages (``batch_id``, ``seq``, ``received_at``, series and period)."""
        spanned = messages.withColumn("span", F.floor(F.col("batch_id") / BATCHES_PER_SPAN))
        spanned.select(*self.message_schema.names).write.mode("append").partitionBy("span").parquet(self.messages_path)

    def messages(self, batches: DataFrame) -> DataFrame:
        """The stored messages of the given ``batch_id``, read from their ranges alone."""
        spans = batches.select(F.floor(F.col("batch_id") / BATCHES_PER_SPAN).cast("long")).distinct().collect()
        folders = [f"{self.messages_path}/span={row[0]}" for row in spans]
        folders = [folder for folder in folders if path_exists(self.spark, folder)]
        if not folders:
            return empty_frame(self.spark, self.message_schema)
        reader = self.spark.read.schema(self.message_schema).option("basePath", self.messages_path)
        return reader.parquet(*folders).join(batches, "batch_id", "left_semi")

    # ------------------------------------------------------------- superseded
    def supersede(self, rows: DataFrame) -> None:
        """Keep rows (in the columns of the data table) that another message displaced."""
        logged = rows.withColumn("logged_at", F.current_timestamp())
        columns = [(F.col(f.name) if f.name in logged.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in self.superseded_schema]
        logged.select(*columns).sortWithinPartitions(BUCKET, PERIOD, *self.kind.key).write.mode("append").partitionBy(BUCKET).parquet(self.superseded_path)

    def forget(self, series: DataFrame) -> None:
        """Mark deleted series (with their bucket), so that no row of theirs is restored."""
        if path_exists(self.spark, self.superseded_path):
            self.supersede(series)

    def heirs(self, keys: DataFrame, rejected: DataFrame) -> DataFrame:
        """What each of ``keys`` (with bucket and period) holds without the ``rejected``
        batches: the latest row that lost it, no row if there is none.

        A row that was corrected by hand is no longer the message it came from, so it stays
        when that message's batch is rejected.
        """
        kind, key, (batch, seq) = self.kind, list(self.kind.key), VERSION_COLUMNS
        if not path_exists(self.spark, self.superseded_path):
            return empty_frame(self.spark, kind.partitioned_schema)
        buckets, periods = (keys.select(F.collect_set(c)).first()[0] for c in (BUCKET, PERIOD))
        lost = self.spark.read.schema(self.superseded_schema).parquet(self.superseded_path).where(F.col(BUCKET).isin(buckets))
        deleted = lost.where("datetime IS NULL").groupBy(*kind.series).agg(F.max("logged_at").alias("deleted_at"))
        values = [BY_HAND, "logged_at", *kind.value_columns]
        return (
            lost.where(F.col(PERIOD).isin(periods))
            .join(keys.select(*key), key, "left_semi")
            .join(deleted, list(kind.series), "left")
            .where("deleted_at IS NULL OR logged_at > deleted_at")
            .join(rejected.select(F.col("batch_id").alias(batch), F.lit(True).alias("rejected")), batch, "left")
            .where(f"rejected IS NULL OR {BY_HAND}")
            .groupBy(*key, BUCKET, PERIOD)
            .agg(F.max(F.struct(batch, seq, *values)).alias("heir"))
            .select(*key, BUCKET, PERIOD, *[F.col(f"heir.{c}").alias(c) for c in (batch, seq, BY_HAND, *kind.value_columns)])
        )
