"""The market-data store: bars and ticks upserted by key into partitioned
Parquet, with a per-series overview kept next to each data table.

Layout under the store root::

    bar_data/bucket=<b>/period=<month>/part-*.parquet
    tick_data/bucket=<b>/period=<day>/part-*.parquet
    bar_overview/v<n>/, tick_overview/v<n>/       one small table each, newest n
    quarantine/bar_feed/, quarantine/tick_feed/   rejected feed messages
    feed_log/bar_feed/, feed_log/tick_feed/       what live feeds stored, and rows that lost their key

One writer at a time: partition rewrites and overview replacements are not
atomic across partitions or tables, so readers should not run while a write is
in progress.  A failed write leaves the data either old or new per partition;
:meth:`SeriesStore.rebuild_overview` restores the overview from the data.
"""

from __future__ import annotations

import functools
import math
from collections import Counter
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tickvault.functions.codes import unknown_code_rows
from tickvault.functions.time import bound_to_store_time, from_store_time
from tickvault.operators import conform as conform_ops
from tickvault.operators import deletes as delete_ops
from tickvault.operators import merge as merge_ops
from tickvault.operators import overview as overview_ops
from tickvault.operators import ranges as range_ops
from tickvault.operators.sizing import checked_broadcast, fits_broadcast, input_bytes
from tickvault.schemas import BARS, BUCKET, BY_HAND, PERIOD, TICKS, VERSION_COLUMNS, SeriesKind
from tickvault.sources.feed_log import FeedLog
from tickvault.sources.layout import Layout
from tickvault.sources.parquet_store import (
    DataTable,
    FeedQuarantine,
    OverviewTable,
    distinct_partitions,
    empty_frame,
)
from tickvault.sources.price_sketches import PriceSketches
from tickvault.sources.workspace import Staging, path_exists

# Rows, or input bytes, one write task should handle at most.
ROWS_PER_WRITE_TASK = 2_000_000
BYTES_PER_WRITE_TASK = 256 << 20

# Rows of one partition that one task merges in a large save.
ROWS_PER_PART = 400_000

# Tag added to every loaded row, marking it as coming from the store.
GATEWAY_NAME = "DB"


@dataclass
class SaveResult:
    """What one save did."""

    rejected_messages: int = 0
    inserted: int = 0
    replaced: int = 0
    stale: int = 0
    partitions_written: int = 0


class SeriesStore:
    """Data, overview and quarantine of one kind of series."""

    def __init__(self, store: "MarketStore", kind: SeriesKind):
        self.store = store
        self.spark = store.spark
        self.kind = kind
        self.layout = store.layout
        root = store.root.rstrip("/")
        self.data = DataTable(self.spark, f"{root}/{kind.data_table}", kind, self.layout)
        self.overview = OverviewTable(self.spark, f"{root}/{kind.overview_table}", kind)
        self.quarantine = FeedQuarantine(self.spark, f"{root}/quarantine/{kind.feed_table}")
        self.feed_log = FeedLog(self.spark, f"{root}/feed_log/{kind.feed_table}", kind)
        self.prices = PriceSketches(self.spark, f"{root}/price_sketches/{kind.data_table}", kind, self.data)

    # ------------------------------------------------------------------ setup
    def ensure(self) -> None:
        self.data.ensure()
        self.overview.ensure()

    def import_rows(self, rows: DataFrame, overview: DataFrame | None = None) -> None:
        """Bulk-load rows (already in stored columns and store time) and,
        optionally, an overview table as it is, without recounting.

        One row is stored per key.  Columns ``batch_id`` and ``seq``, if given, are
        the feed positions of the rows; of rows with one key the latest is stored.  A
        store that holds data already keeps it: imported rows replace those of their
        keys, the later of both feed positions stays with the row, and the overview is
        recounted instead of replaced.
        """
        kind, layout, (batch, seq) = self.kind, self.layout, VERSION_COLUMNS
        conformed = conform_ops.conform_frame(rows, kind, self.store.zone)
        positions = [F.col(c) if c in conformed.columns else F.lit(None) for c in conform_ops.MESSAGE]
        versioned = conformed.select(*kind.column_names, *[p.cast("bigint").alias(c) for p, c in zip(positions, VERSION_COLUMNS)])
        if not self.data.read().isEmpty():
            self._save_by_hand(versioned, F.lit(0))
            return
        # Ranges never part a key, so repeated keys drop out in the tasks that sort and
        # write them.  The partitions an import fills are not known up front: one task per
        # core at least, more as the input grows.
        sort_columns = layout.sort_columns(kind)
        tasks = self._write_tasks(0, self.spark.sparkContext.defaultParallelism, input_bytes(rows))
        ranged = layout.with_partition_columns(kind, versioned).repartitionByRange(tasks, *sort_columns)
        latest = Window.partitionBy(*sort_columns).orderBy(F.desc_nulls_last(batch), F.desc_nulls_last(seq))
        once = ranged.withColumn("place", F.row_number().over(latest)).where("place = 1")
        self.data.write_partitions(once.withColumn(BY_HAND, F.lit(False)))
        if self.prices.in_use():
            self.prices.start()
        if overview is not None:
            self.overview.replace(overview.select(*overview_ops.overview_columns(kind)))

    # ------------------------------------------------------------------ reads
    def rows(self) -> DataFrame:
        return self.data.rows()

    def read_overview(self) -> DataFrame:
        return self.overview.read()

    def _instant(self, column: str) -> Column:
        """The moment at which clocks of the store zone showed ``column``."""
        return F.timestamp_micros(from_store_time(column, self.store.zone))

    def load(self, start: datetime | str, end: datetime | str, instants: bool = False, **series: str) -> DataFrame:
        """One series over ``[start, end]``, both included, ascending, tagged
        with ``gateway_name``.  Naive bounds are store time; zone-aware
        bounds are converted first.  With ``instants`` a column ``instant`` gives
        each row's time as a zone-aware moment."""
        lo = bound_to_store_time(start, self.store.zone)
        hi = bound_to_store_time(end, self.store.zone)
        out = range_ops.load_range(self._range_partitions(series, lo, hi), self.kind, self.layout, series, lo, hi)
        out = out.withColumn("gateway_name", F.lit(GATEWAY_NAME))
        return out.withColumn("instant", self._instant("datetime")) if instants else out

    def _range_partitions(self, series: dict[str, str], lo, hi) -> DataFrame:
        """The stored partitions a one-series range can touch, found from the
        bucket's folder listing alone (no listing of the whole table)."""
        layout, kind = self.layout, self.kind
        probe = self.spark.range(1).select(
            layout.bucket_of(F.lit(series["symbol"]), F.lit(series["exchange"])).alias("b"),
            layout.period_of(kind, lo).alias("p0"),
            layout.period_of(kind, hi).alias("p1"),
        ).first()
        return self.data.read_period_range(probe["b"], probe["p0"], probe["p1"])

    def load_many(self, requests: DataFrame, instants: bool = False) -> DataFrame:
        """Answer a table of range requests (``request_id``, series columns,
        ``start_dt``, ``end_dt``) in one join; ``instants`` as in :meth:`load`."""
        out = range_ops.load_many(self.data.read(), requests, self.kind, self.layout)
        return out.withColumn("instant", self._instant("datetime")) if instants else out

    def request_counts(self, requests: DataFrame) -> DataFrame:
        return range_ops.request_counts(self.data.read(), requests, self.kind, self.layout)

    def snapshot(self, moment: datetime | str) -> DataFrame:
        """The last row of every listed series at or before ``moment``, tagged like a load.

        The search goes back from the moment's own period in steps that double, and each
        step looks only for the series that the later periods don't have.  So old
        partitions are read for silent series alone.
        """
        kind, layout, series = self.kind, self.layout, list(self.kind.series)
        at = bound_to_store_time(moment, self.store.zone)
        staging = Staging(self.spark, "snapshot")  # the result reads from it, so it stays
        missing = staging.put(self.overview.read().where(F.col("start_dt") <= at).select(*series, "start_dt"), "series")
        data, found, days = self.data.read(), empty_frame(self.spark, kind.schema), 1
        newest = F.date_add(layout.period_of(kind, at), 1)
        while oldest := missing.agg(F.min("start_dt")).first()[0]:
            first = F.date_sub(newest, days)
            rows = data.where((F.col(PERIOD) >= first) & (F.col(PERIOD) < newest) & (F.col("datetime") <= at))
            last = rows.join(missing, series, "left_semi").groupBy(*series).agg(F.max_by(F.struct(*kind.column_names), "datetime").alias("last"))
            last = staging.put(last.select("last.*"), "found")
            found = found.unionByName(last)
            if self.spark.range(1).select(first <= layout.period_of(kind, F.lit(oldest))).first()[0]:
                break
            missing = staging.put(missing.join(last, series, "left_anti"), "series")
            newest, days = first, 2 * days
        return found.withColumn("gateway_name", F.lit(GATEWAY_NAME))

    def count_rows(self, **series: str) -> int:
        """Stored rows of one series, or of the whole table without arguments."""
        df = self.data.read()
        if series:
            bucket = self.layout.bucket_of(F.lit(series["symbol"]), F.lit(series["exchange"]))
            df = df.where((F.col(BUCKET) == bucket) & range_ops.series_predicate(self.kind, series))
        return df.count()

    def stored_of(self, series: DataFrame) -> DataFrame:
        """Stored rows of the given series (a small distinct frame).

        The scan is pruned to the buckets of those series, and the series
        list is broadcast behind a size check.
        """
        buckets = [
            r[0]
            for r in series.select(self.layout.bucket_of(F.col("symbol"), F.col("exchange")).alias("b"))
            .distinct()
            .collect()
        ]
        return self.data.read_buckets(buckets).join(checked_broadcast(series), list(self.kind.series), "left_semi")

    # --------------------------------------------------------------- overview
    def rebuild_overview(self) -> DataFrame:
        """Recompute the overview from the data and replace the table whole:
        rows of series without data disappear and wrong rows are corrected."""
        self.overview.replace(overview_ops.series_stats(self.data.read(), self.kind))
        return self.overview.read()

    def list_overview(self, instants: bool = False) -> DataFrame:
        """The overview as stored, rebuilt first only when it is wholly empty
        while the data is not.  ``start_dt``/``end_dt`` come back as
        ``start``/``end``: store time, or zone-aware moments with ``instants``."""
        if self.overview.read().isEmpty() and not self.data.read().isEmpty():
            self.rebuild_overview()
        return self.overview.read().select(
            *self.kind.series,
            "count",
            (self._instant("start_dt") if instants else F.col("start_dt")).alias("start"),
            (self._instant("end_dt") if instants else F.col("end_dt")).alias("end"),
        )

    # ------------------------------------------------------------------ saves
    def price_overview(self, **shares: float) -> DataFrame:
        """The overview's ``count`` of every series, with estimated quantiles of its prices:
        one column for each named share, such as ``median=0.5``.

        The first call sketches all stored prices; saves and deletes then keep the sketches
        current, so later calls read no stored rows."""
        if not self.prices.in_use():
            self.prices.start()
        series = list(self.kind.series)
        return self.read_overview().select(*series, "count").join(self.prices.quantiles(**shares), series, "left")

    def save(
        self,
        rows: DataFrame,
        stream: bool = False,
        order_column: str | None = None,
        venues: DataFrame | None = None,
        periods: DataFrame | None = None,
    ) -> SaveResult:
        """Upsert a frame of bars or ticks.

        The frame needs the series columns and ``datetime``; absent value
        columns take their defaults, and a null in a required column fails
        the save before anything is stored.  Among rows with one key the greatest
        ``order_column`` wins (any if not given).  The save always replaces
        stored rows of its keys, whatever wrote them.  A replaced row keeps its
        feed position, so feed messages that were applied before the save do not
        undo it when they arrive again.

        With ``venues`` or ``periods``, the known exchange and interval codes, a
        frame that holds any other code is refused whole.
        """
        for column, known in (("exchange", venues), ("interval", periods)):
            if known is not None and column in self.kind.series:
                if not unknown_code_rows(rows, column, known, column).isEmpty():
                    raise ValueError(f"the rows hold an unknown {column} code")
        order = F.col(order_column) if order_column else F.monotonically_increasing_id()
        conformed = conform_ops.conform_frame(rows.drop("batch_id").withColumn("seq", order), self.kind, self.store.zone)
        if order_column:  # of any type that can be ordered; nulls come first
            last = F.max_by(F.struct(*self.kind.column_names), F.struct("seq")).alias("last")
            conformed = conformed.groupBy(*self.kind.key).agg(last).select("last.*", F.lit(0).cast("bigint").alias("seq"))
        unknown = {c: F.lit(None).cast("bigint") for c in VERSION_COLUMNS}
        return self._save_by_hand(conformed.withColumns(unknown), F.col("seq"), stream)

    def _save_by_hand(self, rows: DataFrame, order: Column, stream: bool = False) -> SaveResult:
        """Save rows in stored columns, whatever wrote the stored ones.  Of rows with one key
        the last by ``order`` wins, then the one with the latest feed position."""
        position = [F.lit(None).cast("bigint").alias("batch_id"), order.cast("bigint").alias("seq")]
        return self._upsert(rows.select(*position, *VERSION_COLUMNS, *self.kind.column_names), stream=stream, by_hand=True)

    def save_feed(self, feed: DataFrame, venues: DataFrame, periods: DataFrame | None = None, stream: bool = False, recount: bool | None = None) -> SaveResult:
        """Apply raw feed batches: reject invalid batches whole (their
        messages go to the quarantine table), upsert the accepted ones, and
        update the overview.

        With ``stream`` the overview is updated incrementally from the new
        keys alone; otherwise every touched series is recounted.  ``recount``
        forces a recount even for a streaming save (the first micro-batch
        after a start, whose earlier attempt may have written data but not
        the overview).

        A stream may bring a batch in several calls.  Once a part of it was
        rejected, its later parts are too, and the parts stored before are taken
        back.  An ordinary save holds whole batches and judges them afresh.
        """
        kind, layout = self.kind, self.layout
        with Staging(self.spark, "feed") as staging:
            before = self.quarantine.batches() if stream else None
            checked, verdicts = self._checked(feed, venues, periods, staging, before)
            rejected = verdicts.where("NOT accepted").select("batch_id")
            n_rejected = 0
            if not rejected.isEmpty():
                n_rejected = self._quarantine(checked)
                if stream:
                    self._take_back(rejected)
                feed = conform_ops.accepted_rows(checked)
            conformed = conform_ops.conform_feed_rows(feed, kind, self.store.zone, keep=("received_at",))
            if stream:
                self.feed_log.add_messages(conformed.withColumn(PERIOD, layout.period_of(kind, F.col("datetime"))))
            result = self._upsert(conformed.drop("received_at"), stream=stream and not recount, may_return=stream)
        result.rejected_messages = n_rejected
        return result

    def _take_back(self, rejected: DataFrame) -> None:
        """Undo what earlier parts of the ``rejected`` feed batches stored.

        Their messages go to the quarantine, and each key returns to what it would
        hold without them.  Only rows that still are such a message change, so
        repeating this after a failure is safe.
        """
        kind, layout, key = self.kind, self.layout, list(self.kind.key)
        with Staging(self.spark, "take-back") as staging:
            messages = staging.put(self.feed_log.messages(rejected), "messages")
            if messages.isEmpty():
                return
            known = self.quarantine.read().select(*conform_ops.MESSAGE)
            reported = messages.withColumn("reason", F.lit("batch_rejected")).join(known, list(conform_ops.MESSAGE), "left_anti")
            self.quarantine.append(reported.select(*conform_ops.MESSAGE, "reason", "received_at"))

            held = messages.withColumn(BUCKET, layout.bucket_of(F.col("symbol"), F.col("exchange")))
            of_batch = rejected.withColumnRenamed("batch_id", VERSION_COLUMNS[0])
            gone = self.data.read_partitions(distinct_partitions(held)).where(f"NOT coalesce({BY_HAND}, false)")
            gone = staging.put(gone.join(of_batch, VERSION_COLUMNS[0], "left_semi").select(*key, BUCKET, PERIOD), "gone")
            pairs = distinct_partitions(gone)
            if pairs:
                self._keep_replaced(pairs)
                heirs = staging.put(self.feed_log.heirs(gone, self.quarantine.batches()), "heirs")
                left = self.data.read_partitions(pairs).join(gone.select(*key), key, "left_anti").unionByName(heirs)
                filled = set(distinct_partitions(left))
                if filled:
                    self.data.write_partitions(left)
                self.data.remove_emptied_partitions([p for p in pairs if p not in filled])
                self.prices.refresh(pairs)
            touched = staging.put(overview_ops.touched_series(messages, kind), "touched")
            stored = self._stored_in(touched, self._buckets_of(touched))
            self.overview.replace(overview_ops.recount(self.overview.read(), stored, touched, kind))

    def quarantine_feed(self, feed: DataFrame, venues: DataFrame, periods: DataFrame | None = None) -> int:
        """Check a feed and record the messages of its rejected batches in the
        quarantine table without storing anything; returns their number."""
        with Staging(self.spark, "feed") as staging:
            return self._quarantine(self._checked(feed, venues, periods, staging)[0])

    def _checked(
        self,
        feed: DataFrame,
        venues: DataFrame,
        periods: DataFrame | None,
        staging: Staging,
        rejected_before: DataFrame | None = None,
    ) -> tuple[DataFrame, DataFrame]:
        """The feed with ``reason`` per row and ``accepted`` per batch, and the
        verdicts alone.  Batches in ``rejected_before`` stay rejected.

        The per-batch verdicts (one row per ``batch_id``) are staged, so the
        aggregate over the feed runs once although the quarantine and the
        upsert both use it, and the planner joins them back knowing their
        true size.  The feed rows themselves are read again by each use: a
        file source (or a micro-batch of one) rescans cheaply and recomputes
        safely after an executor loss.
        """
        reasoned = conform_ops.row_reasons(feed, self.kind, venues, periods)
        verdicts = conform_ops.batch_verdicts(reasoned)
        if rejected_before is not None:
            before = rejected_before.select("batch_id", F.lit(True).alias("before"))
            accepted = F.col("accepted") & F.col("before").isNull()
            verdicts = verdicts.join(before, "batch_id", "left").select("batch_id", accepted.alias("accepted"))
        verdicts = staging.put(verdicts, "verdicts")
        return reasoned.join(verdicts, "batch_id"), verdicts

    def _quarantine(self, checked: DataFrame) -> int:
        """Append the rejected messages of a checked feed to the quarantine
        table; returns their number."""
        seen = Observation()
        self.quarantine.append(conform_ops.rejected_messages(checked).observe(seen, F.count(F.lit(1)).alias("messages")))
        return seen.get["messages"]

    def _upsert(self, conformed: DataFrame, stream: bool, by_hand: bool = False, may_return: bool = False) -> SaveResult:
        """Store the last row per key of ``conformed`` unless a later message has.

        With ``by_hand`` the rows replace whatever is stored, and each keeps the later of
        two feed positions: its own (in the version columns, if it has any) and that of
        the row it replaces.  With ``may_return`` what is stored may be taken back, so every
        row that loses its key to it is kept: in its file if rows are only added, else aside.
        """
        kind, layout, key = self.kind, self.layout, list(self.kind.key)
        result = SaveResult()
        with Staging(self.spark, "upsert") as staging:
            winners = merge_ops.latest_per_key(conformed, kind, with_first_batch=may_return)
            winners = staging.put(layout.with_partition_columns(kind, winners), "winners")
            contested = F.count(F.when(F.expr("first_batch < batch_id"), 1)) if may_return else F.lit(0)
            rows = winners.groupBy(BUCKET, PERIOD).agg(F.count(F.lit(1)), contested, F.count("batch_id")).collect()
            if not rows:
                return result
            brought = {(bucket, period): n for bucket, period, n, *_ in rows}
            # A feed adds its rows, which all have a feed position, and rewrites nothing.
            adds = may_return and all(n == positioned for _, _, n, _, positioned in rows)
            stored = self.data.read_partition_files(list(brought))
            met = merge_ops.met_keys(winners, stored, kind, sum(brought.values()), with_rows=may_return and not adds)
            met = staging.put(self.data.latest(met) if self.data.added_to(stored) else met, "met")
            found, kept_in = Counter(), Counter()
            for status, bucket, period, n in met.groupBy("status", BUCKET, PERIOD).count().collect():
                found[status] += n
                kept_in[bucket, period] += n if status != "replaced" else 0
            result.replaced, result.stale = found["replaced"], found["repeated"] + found["outdated"]
            result.inserted = sum(brought.values()) - found.total()
            write_pairs = sorted(p for p, n in brought.items() if n > kept_in[p])
            replaced = met.where("status = 'replaced'").select(*key)

            lost = []
            if any(r[3] for r in rows):
                lost.append(self._as_stored(merge_ops.earlier_batches(conformed, winners, kind)))
            if found["outdated"] and (may_return or self.feed_log.in_use()):
                lost.append(self._as_stored(winners.join(met.where("status = 'outdated'").select(*key), key, "left_semi")))
            if may_return and not adds and result.replaced:
                lost.append(met.where("status = 'replaced'").select(*kind.column_names, *VERSION_COLUMNS, BY_HAND, BUCKET, PERIOD))
            if lost:
                self.feed_log.supersede(functools.reduce(DataFrame.unionByName, lost))

            if write_pairs:
                if by_hand:
                    to_write = self._with_positions(winners, met)
                elif result.stale:
                    to_write = self._as_stored(winners.join(met.where("status <> 'replaced'").select(*key), key, "left_anti"))
                else:
                    to_write = self._as_stored(winners)
                result.partitions_written = len(write_pairs)
                n_write = result.inserted + result.replaced
                if adds:
                    tasks = self._write_tasks(n_write, self.spark.sparkContext.defaultParallelism)
                    self.data.add_rows(to_write.repartitionByRange(tasks, *layout.sort_columns(kind)))
                else:
                    self._keep_replaced(write_pairs)
                    old = self.data.read_partitions(write_pairs)
                    self._rewrite(old, replaced, result.replaced, to_write, n_write, len(write_pairs))
            # Partitions without a change are included: an earlier try may have ended before this step.
            self.prices.refresh(sorted(brought))
            self._update_overview(winners, met, stream, sorted({bucket for bucket, _ in brought}))
        return result

    def _keep_replaced(self, pairs: list[tuple[int, date]]) -> None:
        """Log the rows that added ones have replaced in partitions about to be written whole,
        as the batches of the added ones may still be taken back."""
        if self.feed_log.in_use():
            replaced = self.data.replaced_rows(pairs)
            if replaced is not None:
                self.feed_log.supersede(replaced)

    def _as_stored(self, messages: DataFrame) -> DataFrame:
        """Feed messages in the columns of the data table."""
        position = [F.col(c).alias(v) for c, v in zip(conform_ops.MESSAGE, VERSION_COLUMNS)]
        return messages.select(*self.kind.column_names, *position, F.lit(False).alias(BY_HAND), BUCKET, PERIOD)

    def _with_positions(self, winners: DataFrame, met: DataFrame) -> DataFrame:
        """Rows saved by hand, each with the later of its own feed position and that of the
        row it replaces, if any."""
        key, position = list(self.kind.key), F.when(F.col(VERSION_COLUMNS[0]).isNotNull(), F.struct(*VERSION_COLUMNS))
        held = met.select(*key, position.alias("held"))
        joined = winners.withColumn("own", position).drop(*VERSION_COLUMNS).join(held, key, "left")
        own_is_last = F.expr("own IS NOT NULL AND (held IS NULL OR own >= held)")
        return joined.select(
            *self.kind.column_names, *[F.greatest("own", "held")[c].alias(c) for c in VERSION_COLUMNS], (~own_is_last).alias(BY_HAND), BUCKET, PERIOD
        )

    def _write_tasks(self, rows: int, partitions: int, input_bytes: int = 0) -> int:
        """Tasks for a partition write: enough that none handles more than
        ``ROWS_PER_WRITE_TASK`` rows (or ``BYTES_PER_WRITE_TASK`` input bytes),
        and at least one per written partition up to the shuffle
        parallelism.  The count is explicit so adaptive execution keeps it."""
        shuffle = int(self.spark.conf.get("spark.sql.shuffle.partitions", "200"))
        return max(
            1,
            math.ceil(rows / ROWS_PER_WRITE_TASK),
            math.ceil(input_bytes / BYTES_PER_WRITE_TASK),
            min(partitions, shuffle),
        )

    def _rewrite(self, old: DataFrame, replaced: DataFrame, n_replaced: int, to_write: DataFrame, n_write: int, n_partitions: int) -> None:
        """Write the touched partitions: old rows minus ``replaced`` keys, plus
        the rows to write.

        When a save is small enough to broadcast, old rows are only scanned and
        filtered, keeping their file order, and only new rows are shuffled into
        sorted ranges.  Otherwise one shuffle brings old and new rows of a key to
        the task that sorts and writes them, and replaced rows drop out there.
        """
        key, sort_cols = list(self.kind.key), self.layout.sort_columns(self.kind)
        if fits_broadcast(to_write, n_write):
            if n_replaced:
                old = old.join(F.broadcast(replaced), key, "left_anti")
            new = to_write.repartitionByRange(self._write_tasks(n_write, n_partitions), *sort_cols)
            self.data.write_partitions(old.select(*to_write.columns).unionByName(new))
            return
        # Large partitions are dealt over several tasks by series and hour; each part is one file.
        both = old.select(*to_write.columns, F.lit(1).alias("age")).unionByName(to_write.withColumn("age", F.lit(0)))
        sizes = [(*row[:2], math.ceil(row[2] / ROWS_PER_PART)) for row in both.groupBy(BUCKET, PERIOD).count().collect()]
        parts = self.spark.createDataFrame(sizes, f"{BUCKET} int, {PERIOD} date, parts int")
        part = F.pmod(F.xxhash64(*self.kind.series, F.date_trunc("HOUR", "datetime")), F.col("parts"))
        dealt = both.join(F.broadcast(parts), [BUCKET, PERIOD]).withColumn("part", part)
        # Spare tasks make it rare that one task gets several large parts.
        tasks = 2 * sum(n for *_, n in sizes if n > 1) + self._write_tasks(n_write, n_partitions)
        newest = Window.partitionBy(*sort_cols, "part").orderBy("age")
        latest = dealt.repartition(tasks, BUCKET, PERIOD, "part").withColumn("place", F.row_number().over(newest))
        self.data.write_partitions(latest.where("place = 1"))

    def _update_overview(self, winners: DataFrame, met: DataFrame, stream: bool, buckets: list[int]) -> None:
        """Bring the overview in line after a data write.

        An ordinary save (and the first micro-batch after a stream starts)
        recounts every touched series from its stored rows.  A streaming save
        adds the new keys to listed series and counts only unlisted ones.
        """
        kind = self.kind
        series = list(kind.series)
        touched = overview_ops.touched_series(winners, kind)
        current = self.overview.read()
        with Staging(self.spark, "overview") as staging:
            if stream:
                # Only series the overview does not list yet are counted from
                # stored rows, and only their buckets are read: a micro-batch
                # of listed series reads no history at all.
                unlisted = staging.put(touched.join(current.select(*series), series, "left_anti"), "unlisted")
                first = overview_ops.series_stats(self._stored_in(unlisted, self._buckets_of(unlisted)), kind)
                inserted = winners.select(*kind.key).join(met.select(*kind.key), list(kind.key), "left_anti")
                fresh = overview_ops.increment(current, inserted, first, kind)
            else:
                fresh = overview_ops.recount(current, self._stored_in(touched, buckets), touched, kind)
            self.overview.replace(fresh)

    def _buckets_of(self, series: DataFrame) -> list[int]:
        """The buckets of a frame of series; at most the layout's bucket count."""
        bucket = self.layout.bucket_of(F.col("symbol"), F.col("exchange"))
        return sorted(r[0] for r in series.select(bucket.alias("b")).distinct().collect())

    def _stored_in(self, series: DataFrame, buckets: list[int]) -> DataFrame:
        """Stored rows of ``series``, whose buckets are among ``buckets``.
        The series list is touched-series sized and is broadcast by the
        planner when small (its source is a staged table with known size)."""
        return self.data.read_buckets(buckets).join(series, list(self.kind.series), "left_semi")

    def compact(self, file_bytes: int = BYTES_PER_WRITE_TASK) -> int:
        """Merge the small files of partitions that have more than their size needs, one
        per ``file_bytes``, and drop the rows that a live feed has replaced there; returns
        the number of partitions rewritten.

        Rows and overview stay as they are.  Partitions are replaced whole when the write
        commits, so a merge that is cut off leaves the old files.
        """
        with Staging(self.spark, "compact") as staging:
            stored = self.data.read_files()
            files = stored.select(BUCKET, PERIOD, "_metadata.file_path", "_metadata.file_size").distinct()
            added = F.concat_ws("/", F.col(BUCKET).cast("string"), F.col(PERIOD).cast("string")).isin(self.data.added_to(stored))
            needed = F.ceil(F.sum("file_size") / file_bytes).cast("int").alias("needed")
            crowded = files.groupBy(BUCKET, PERIOD).agg(needed, F.count(F.lit(1)).alias("files")).where((F.col("files") > F.col("needed")) | added)
            crowded = staging.put(crowded, "crowded")
            pairs = distinct_partitions(crowded)
            if pairs:
                self._keep_replaced(pairs)
                # Hours of one series stay together, and each part of a partition is one task's.
                hour = F.expr("extract(HOUR FROM datetime)")
                part = F.pmod(F.xxhash64(*self.kind.series, F.to_date("datetime"), hour), F.col("needed"))
                rows = self.data.read_partitions(pairs).join(crowded.select(BUCKET, PERIOD, "needed"), [BUCKET, PERIOD])
                tasks = crowded.agg(F.sum("needed")).first()[0]
                self.data.write_partitions(rows.withColumn("part", part).repartition(tasks, BUCKET, PERIOD, "part"))
            return len(pairs)

    # ---------------------------------------------------------------- deletes
    def delete_series(self, deletes: DataFrame) -> DataFrame:
        """Apply whole-series delete requests (``delete_id``, ``kind``,
        series columns, ``requested_at``) of this kind.

        Returns one row per delete with ``removed``, the rows still stored
        when it applied, counted before anything is deleted.  Partitions that
        held the series are rewritten without it; those left empty are
        removed, and so are the series' overview rows.
        """
        kind = self.kind
        series = list(kind.series)
        staging = Staging(self.spark, "delete")
        targets = staging.put(delete_ops.delete_targets(deletes, kind), "targets")
        affected = self.stored_of(targets)
        report = staging.put(delete_ops.removed_counts(deletes, affected, kind), "report")
        pairs = distinct_partitions(affected)
        if pairs:
            # The touched partitions are rewritten straight from their own
            # files, as an upsert does: dynamic partition overwrite keeps the
            # old files until the job commits, so a retried task reads them
            # again.  Which partitions keep any rows is found first from the
            # series columns alone, a narrow scan, instead of staging a copy.
            targets_b = checked_broadcast(targets)
            survivors = self.data.read_partitions(pairs).join(targets_b, series, "left_anti")
            kept_pairs = set(distinct_partitions(survivors.select(*series, BUCKET, PERIOD)))
            if kept_pairs:
                self._keep_replaced(sorted(kept_pairs))
                self.data.write_partitions(survivors)
            self.data.remove_emptied_partitions([p for p in pairs if p not in kept_pairs])
            self.prices.refresh(pairs)
        fresh = self.overview.read().join(checked_broadcast(targets), series, "left_anti")
        self.overview.replace(fresh)
        self.feed_log.forget(targets.withColumn(BUCKET, self.layout.bucket_of(F.col("symbol"), F.col("exchange"))))
        # The report stays readable after this call: it lives in the staging
        # folder, which is left for the session's checkpoint cleanup.
        return report

    def delete(self, **series: str) -> int:
        """Delete one whole series; returns the number of rows removed."""
        row = {"delete_id": 0, "kind": self.kind.name, "requested_at": None, **{c: series.get(c) for c in ("symbol", "exchange", "interval")}}
        from tickvault.schemas import SERIES_DELETES_SCHEMA

        df = self.spark.createDataFrame([row], SERIES_DELETES_SCHEMA)
        return int(self.delete_series(df).first()["removed"])


class MarketStore:
    """A store of bars and ticks under one root folder.

    ``zone`` is the store zone: stored times are wall-clock readings there.
    ``layout`` fixes the partitioning and must stay the same for the life of
    a store.
    """

    def __init__(self, spark: SparkSession, root: str, zone: str = "UTC", layout: Layout | None = None):
        self.spark = spark
        self.root = root
        self.zone = zone
        self.layout = layout or Layout()
        self.bars = SeriesStore(self, BARS)
        self.ticks = SeriesStore(self, TICKS)

    @classmethod
    def create(cls, spark: SparkSession, root: str, zone: str | None = None, layout: Layout | None = None) -> "MarketStore":
        """Open a store, creating its tables if absent.  Existing data is
        untouched; a new store reads as empty.

        The layout and the zone (UTC if not given) are recorded in the store when
        it is created and read back whenever it is opened again.  A different
        ``layout`` or ``zone`` for an existing store is an error: its partitions
        could no longer be found, or new rows would get other keys.
        """
        layout_path = f"{root.rstrip('/')}/_layout"
        if path_exists(spark, layout_path):
            stored, stored_zone = Layout.load(spark, layout_path)
            if layout is not None and layout != stored:
                raise ValueError(f"the store at {root} was created with {stored}, not {layout}")
            if zone not in (None, stored_zone):
                raise ValueError(f"the store at {root} keeps {stored_zone} time, not {zone}")
            layout, zone = stored, stored_zone
        else:
            layout, zone = layout or Layout(), zone or "UTC"
            layout.save(spark, layout_path, zone)
        store = cls(spark, root, zone, layout)
        store.bars.ensure()
        store.ticks.ensure()
        return store

    def of(self, kind: str | SeriesKind) -> SeriesStore:
        name = kind if isinstance(kind, str) else kind.name
        return {"bar": self.bars, "tick": self.ticks}[name]

    # Method names of the original single-file store, for callers moving over.
    def save_bar_data(self, bars: DataFrame, stream: bool = False) -> bool:
        self.bars.save(bars, stream=stream)
        return True

    def save_tick_data(self, ticks: DataFrame, stream: bool = False) -> bool:
        self.ticks.save(ticks, stream=stream)
        return True

    def load_bar_data(self, symbol: str, exchange: str, interval: str, start, end) -> DataFrame:
        return self.bars.load(start, end, symbol=symbol, exchange=exchange, interval=interval)

    def load_tick_data(self, symbol: str, exchange: str, start, end) -> DataFrame:
        return self.ticks.load(start, end, symbol=symbol, exchange=exchange)

    def delete_bar_data(self, symbol: str, exchange: str, interval: str) -> int:
        return self.bars.delete(symbol=symbol, exchange=exchange, interval=interval)

    def delete_tick_data(self, symbol: str, exchange: str) -> int:
        return self.ticks.delete(symbol=symbol, exchange=exchange)

    def get_bar_overview(self) -> DataFrame:
        return self.bars.list_overview()

    def get_tick_overview(self) -> DataFrame:
        return self.ticks.list_overview()

    def init_bar_overview(self) -> None:
        self.bars.rebuild_overview()
