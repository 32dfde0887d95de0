"""Physical layout of the stored data tables.

Each data table is Hive-partitioned by two columns derived from the key:

* ``bucket``: ``pmod(xxhash64(symbol, exchange), buckets)``.  Every series of
  one instrument lands in one bucket, so a series delete rewrites only that
  bucket's partitions and a load prunes to one bucket.  Partitioning by
  symbol itself would make thousands of tiny directories; by exchange it would
  put opaque codes (with spaces or odd case) into directory names.
* ``period``: the first day of the bar's month, or the tick's day.  Loads over
  a time range read only the periods the range can touch.

Both columns derive from the key, so an upsert never moves a row.  Inside a
partition, files are sorted by ``(symbol, exchange, [interval,] datetime)`` so
Parquet row-group statistics skip most of a partition for a one-series load.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tickvault.schemas import BUCKET, PERIOD, SeriesKind

# Stored bytes one bucket should hold over the life of a store.  With daily
# tick partitions over a few years this keeps partitions in the hundreds of
# megabytes at any volume.
BYTES_PER_BUCKET = 64 << 30


@dataclass(frozen=True)
class Layout:
    buckets: int = 1
    bar_grain: str = "month"
    tick_grain: str = "day"

    @classmethod
    def sized_for(cls, stored_bytes: int, **grains: str) -> "Layout":
        """A layout for a store expected to hold ``stored_bytes``: the bucket
        count grows with the volume (a power of two)."""
        wanted = max(1, math.ceil(stored_bytes / BYTES_PER_BUCKET))
        return cls(buckets=1 << (wanted - 1).bit_length(), **grains)

    def save(self, spark: SparkSession, path: str, zone: str) -> None:
        """Record the layout and the store zone, as a one-row JSON table."""
        values = {**asdict(self), "zone": zone}
        spark.range(1).select(*[F.lit(v).alias(k) for k, v in values.items()]).coalesce(1).write.mode(
            "error"
        ).json(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> tuple["Layout", str]:
        """The recorded layout and store zone."""
        row = spark.read.schema("buckets int, bar_grain string, tick_grain string, zone string").json(path).first()
        return cls(int(row["buckets"]), row["bar_grain"], row["tick_grain"]), row["zone"] or "UTC"

    def grain(self, kind: SeriesKind) -> str:
        return self.bar_grain if kind.name == "bar" else self.tick_grain

    def bucket_of(self, symbol: Column, exchange: Column) -> Column:
        return F.pmod(F.xxhash64(symbol, exchange), F.lit(self.buckets)).cast("int")

    def period_of(self, kind: SeriesKind, ts: Column) -> Column:
        day = ts.cast("date")
        grain = self.grain(kind)
        if grain == "day":
            return day
        if grain == "month":
            return F.trunc(day, "month")
        if grain == "year":
            return F.trunc(day, "year")
        raise ValueError(f"unknown time grain {grain!r}")

    def period_step(self, kind: SeriesKind) -> str:
        return {"day": "1 day", "month": "1 month", "year": "1 year"}[self.grain(kind)]

    def with_partition_columns(self, kind: SeriesKind, df):
        return df.withColumn(BUCKET, self.bucket_of(F.col("symbol"), F.col("exchange"))).withColumn(
            PERIOD, self.period_of(kind, F.col("datetime"))
        )

    def sort_columns(self, kind: SeriesKind) -> list[str]:
        return [BUCKET, PERIOD, *kind.series, "datetime"]

    def range_partitions(self, kind: SeriesKind, symbol: str, exchange: str, start: Column, end: Column) -> Column:
        """Partition predicate for one series over ``[start, end]``.

        Built from literals only, so Catalyst folds it and the scan lists
        just the matching partition folders.
        """
        return (
            (F.col(BUCKET) == self.bucket_of(F.lit(symbol), F.lit(exchange)))
            & (F.col(PERIOD) >= self.period_of(kind, start))
            & (F.col(PERIOD) <= self.period_of(kind, end))
        )

    def series_periods(self, kind: SeriesKind, start: Column, end: Column, stored: tuple[Column, Column]) -> Column:
        """The array of periods a range ``[start, end]`` touches between the first
        and the last ``stored`` one (empty when there is none)."""
        first = F.greatest(self.period_of(kind, start), stored[0])
        last = F.least(self.period_of(kind, end), stored[1])
        return F.when(
            (start <= end) & (first <= last),
            F.sequence(first, last, F.expr(f"INTERVAL {self.period_step(kind)}")),
        ).otherwise(F.array().cast("array<date>"))
