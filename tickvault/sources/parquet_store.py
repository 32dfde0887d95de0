"""Parquet tables of a store: partitioned data tables and small overview tables.

Parquet has no row-level writes, so a data table changes by rewriting whole
partitions with dynamic partition overwrite: only partitions present in the
written frame are replaced and all others are left alone.  Spark stages the new
files and swaps them in at job commit, so a task or executor lost during the
write is simply retried against the old files, which stay readable until then.

A live feed would rewrite its partitions with every micro-batch, so its rows are
added in files of their own instead.  Until a partition is next written whole, reads
return the row with the latest feed position of each key in it.

An overview table is replaced as a whole.  Each new content is a folder of its
own, and readers take the newest complete one, so a write that is cut off leaves
the former overview in place.
"""

from __future__ import annotations

from collections import Counter
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F

from tickvault.schemas import BUCKET, BY_HAND, PERIOD, VERSION_COLUMNS, SeriesKind
from tickvault.sources.layout import Layout
from tickvault.sources.workspace import _delete_path, _hadoop_fs, path_exists

# Upper bound on rows per written file, so a hot partition splits into
# several files instead of one very large one.
MAX_RECORDS_PER_FILE = 4_000_000

# How the names of files begin whose rows may have keys that older files of the partition have too.
ADDED = "added"

# Partitions that a read names one by one.
MOST_PATHS = 2_000


class DataTable:
    """One partitioned data table (bars or ticks) under a store root."""

    def __init__(self, spark: SparkSession, path: str, kind: SeriesKind, layout: Layout):
        self.spark = spark
        self.path = path
        self.kind = kind
        self.layout = layout

    def ensure(self) -> None:
        """Create the table folder when absent; existing data is untouched."""
        fs, jpath = _hadoop_fs(self.spark, self.path)
        if not fs.exists(jpath):
            fs.mkdirs(jpath)

    def read(self) -> DataFrame:
        """One row per key, version and partition columns included.

        Always a fresh read, so frames made before a rewrite are never reused.
        """
        return self._merged(self.read_files())

    def read_files(self) -> DataFrame:
        """The rows of all files, with those that added ones have replaced."""
        return self.spark.read.schema(self.kind.partitioned_schema).parquet(self.path)

    def added_to(self, stored: DataFrame) -> list[str]:
        """Partitions (``bucket/period``) read by ``stored`` in which keys may have several rows."""
        files, added = Counter(), set()
        for path in stored.inputFiles():
            folder, name = path.rsplit("/", 1)
            files[folder] += 1
            if name.startswith(ADDED):
                added.add(folder)
        return ["/".join(part.split("=", 1)[1] for part in folder.split("/")[-2:]) for folder in sorted(added) if files[folder] > 1]

    def _with_later(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``later``: true if their key has a row with a later feed position, else null."""
        by_position = Window.partitionBy(*self.kind.key, BUCKET, PERIOD).orderBy(*[F.desc_nulls_last(c) for c in VERSION_COLUMNS])
        return rows.withColumn("later", F.lag(F.lit(True)).over(by_position))

    def latest(self, rows: DataFrame) -> DataFrame:
        """The row with the latest feed position of each key."""
        return self._with_later(rows).where("later IS NULL").drop("later")

    def replaced_rows(self, pairs: list[tuple[int, date]]) -> DataFrame | None:
        """Rows of the given partitions that added ones have replaced; None if none were added."""
        stored = self.read_partition_files(pairs)
        added = self.added_to(stored)
        return self._with_later(stored.where(_lies_in(added))).where("later").drop("later") if added else None

    def _merged(self, stored: DataFrame) -> DataFrame:
        added = self.added_to(stored)
        if not added:
            return stored
        return stored.where(~_lies_in(added)).unionByName(self.latest(stored.where(_lies_in(added))))

    def _read_paths(self, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_frame(self.spark, self.kind.partitioned_schema)
        return (
            self.spark.read.schema(self.kind.partitioned_schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def _bucket_folder(self, bucket: int) -> str:
        return f"{self.path.rstrip('/')}/{BUCKET}={int(bucket)}"

    def existing_periods(self, bucket: int) -> list[date]:
        """Periods stored in one bucket, from one folder listing."""
        fs, jpath = _hadoop_fs(self.spark, self._bucket_folder(bucket))
        if not fs.exists(jpath):
            return []
        out = []
        for status in fs.listStatus(jpath):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(f"{PERIOD}="):
                out.append(date.fromisoformat(name.split("=", 1)[1]))
        return out

    def read_partitions(self, pairs: list[tuple[int, date]]) -> DataFrame:
        """Only the given partitions that exist, one row per key."""
        return self._merged(self.read_partition_files(pairs))

    def read_partition_files(self, pairs: list[tuple[int, date]]) -> DataFrame:
        """The given partitions as :meth:`read_files` has them, without listing the rest of
        the table: one folder listing per bucket involved.

        Beyond ``MOST_PATHS`` partitions the table is listed by Spark's own parallel
        listing instead, and the partitions are picked by a join that prunes the scan."""
        if len(pairs) > MOST_PATHS:
            picked = self.spark.createDataFrame(pairs, f"{BUCKET} int, {PERIOD} date")
            return self.read_files().join(F.broadcast(picked), [BUCKET, PERIOD], "left_semi")
        wanted: dict[int, set[date]] = {}
        for b, p in pairs:
            wanted.setdefault(int(b), set()).add(p)
        paths = [
            self.partition_folder(b, p)
            for b, periods in sorted(wanted.items())
            for p in sorted(set(self.existing_periods(b)) & periods)
        ]
        return self._read_paths(paths)

    def read_buckets(self, buckets: list[int]) -> DataFrame:
        """Every partition of the given buckets."""
        paths = [self._bucket_folder(b) for b in sorted(set(int(b) for b in buckets))]
        paths = [p for p in paths if path_exists(self.spark, p)]
        return self._merged(self._read_paths(paths))

    def read_period_range(self, bucket: int, first: date, last: date) -> DataFrame:
        """The partitions of one bucket whose period lies in ``[first, last]``."""
        return self.read_partitions([(bucket, p) for p in self.existing_periods(bucket) if first <= p <= last])

    def rows(self) -> DataFrame:
        """The stored columns only."""
        return self.read().select(*self.kind.column_names)

    def write_partitions(self, df: DataFrame) -> None:
        """Replace every partition that ``df`` has rows for.

        ``df`` must hold the stored columns, the version columns, ``by_hand`` and
        the partition columns.  Rows are sorted inside each task by partition and
        key, which gives sorted files and satisfies the writer's ordering.
        """
        self._writer(df).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(self.path)

    def add_rows(self, df: DataFrame) -> None:
        """Add rows, in the columns of :meth:`write_partitions`, and leave stored files alone.

        Each row needs a later feed position than the stored row of its key, which it replaces.
        """
        self._writer(df).mode("append").option("mapreduce.output.basename", ADDED).parquet(self.path)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        cols = [*self.kind.column_names, *VERSION_COLUMNS, BY_HAND, BUCKET, PERIOD]
        ordered = df.select(*cols).sortWithinPartitions(*self.layout.sort_columns(self.kind))
        return ordered.write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy(BUCKET, PERIOD)

    def partition_folder(self, bucket: int, period: date) -> str:
        return f"{self.path.rstrip('/')}/{BUCKET}={int(bucket)}/{PERIOD}={period.isoformat()}"

    def remove_emptied_partitions(self, pairs: list[tuple[int, date]]) -> int:
        """Remove partition folders that a rewrite left without rows.

        Dynamic overwrite cannot replace a partition with nothing, so a
        partition whose every row was deleted keeps its old files until its
        folder is removed.  Only leaf folders of this table named by its own
        partition columns are removed, and only those the caller proved to
        have no remaining rows.
        """
        removed = 0
        for bucket, period in pairs:
            folder = self.partition_folder(bucket, period)
            fs, jpath = _hadoop_fs(self.spark, folder)
            if fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory():
                fs.delete(jpath, True)
                removed += 1
        return removed


class OverviewTable:
    """A per-series overview: numbered versions of one small Parquet table.

    A version counts once its write has committed.  Versions that this object
    wrote are removed when a newer one is complete; the last one of an earlier
    session stays.
    """

    def __init__(self, spark: SparkSession, path: str, kind: SeriesKind):
        self.spark = spark
        self.path = path.rstrip("/")
        self.kind = kind
        self._written: list[str] = []

    def ensure(self) -> None:
        """Nothing to create: a store without an overview table lists no
        series until its first save writes one."""

    def read(self) -> DataFrame:
        for version in reversed(self._versions()):
            if path_exists(self.spark, f"{version}/_SUCCESS"):
                return self.spark.read.schema(self.kind.overview_schema).parquet(version)
        return empty_frame(self.spark, self.kind.overview_schema)

    def _versions(self) -> list[str]:
        """Folders of all versions, cut-off ones included, oldest first."""
        fs, root = _hadoop_fs(self.spark, self.path)
        names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
        return [f"{self.path}/{name}" for name in sorted(names) if name.startswith("v")]

    def replace(self, fresh: DataFrame) -> None:
        """Replace the table with ``fresh``, which may read from the current one.

        The write keeps the partitioning of ``fresh``, which adaptive execution
        coalesces to the advisory size.  Funnelling it into one file would also
        pull a final aggregate into one task.
        """
        last = (self._versions() or ["v0"])[-1].rsplit("/v", 1)[-1].lstrip("v")
        version = f"{self.path}/v{int(last) + 1:012d}"
        fresh.select(*self.kind.series, "count", "start_dt", "end_dt").write.mode("error").parquet(version)
        for older in self._written:
            _delete_path(self.spark, older)
        self._written = [version]


class FeedQuarantine:
    """Messages of rejected feed batches, kept apart from the stored data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def append(self, rejected: DataFrame) -> None:
        rejected.write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        from pyspark.sql.types import StructType

        schema = StructType.fromDDL("batch_id bigint, seq bigint, reason string, received_at timestamp")
        if not path_exists(self.spark, self.path):
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.path).dropDuplicates(["batch_id", "seq"])

    def batches(self) -> DataFrame:
        """The ``batch_id`` of every rejected batch."""
        if not path_exists(self.spark, self.path):
            return self.read().select("batch_id")
        return self.spark.read.schema("batch_id bigint").parquet(self.path).distinct()


def _lies_in(partitions: list[str]) -> Column:
    """Whether a row's partition is among ``bucket/period`` names."""
    return F.concat_ws("/", F.col(BUCKET).cast("string"), F.col(PERIOD).cast("string")).isin(partitions)


def empty_frame(spark: SparkSession, schema) -> DataFrame:
    """A typed frame with no rows, built on the JVM side."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def distinct_partitions(df: DataFrame) -> list[tuple[int, date]]:
    """The (bucket, period) pairs ``df`` has rows for.

    This is partition metadata, bounded by the table's partition count, not
    by its rows.
    """
    return [(r[0], r[1]) for r in df.select(BUCKET, PERIOD).distinct().collect()]

