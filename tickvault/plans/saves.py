"""Save jobs: applying a feed to a store and reporting what it did.

Each job reads an export folder (stored tables, feeds and code lists), seeds a
fresh store from it, applies the feed as one set-based save, and returns a
frame read afresh from the written store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickvault.operators import conform as conform_ops
from tickvault.operators import merge as merge_ops
from tickvault.operators import overview as overview_ops
from tickvault.operators.sizing import checked_broadcast
from tickvault.plans.common import Inputs, empty_store, seeded_store
from tickvault.schemas import BARS, TICKS, SeriesKind
from tickvault.store import MarketStore


def saved_store(spark: SparkSession, folder: str, kind: SeriesKind, stream: bool = False) -> MarketStore:
    """Seed a store from ``folder`` and apply the kind's whole feed to it."""
    inputs = Inputs(spark, folder)
    store = seeded_store(spark, folder, kinds=(kind.name,))
    store.of(kind.name).save_feed(inputs.feed(kind), inputs["venues"], inputs.periods_for(kind), stream=stream)
    return store


def accepted_conformed(spark: SparkSession, folder: str, kind: SeriesKind, zone: str = "UTC", distinct: bool = True) -> DataFrame:
    """Accepted feed messages in stored columns and store time, one row per
    message (or with redelivered copies when ``distinct`` is false)."""
    inputs = Inputs(spark, folder)
    accepted, _ = conform_ops.split_feed(inputs.feed(kind), kind, inputs["venues"], inputs.periods_for(kind))
    if distinct:
        return conform_ops.conform_feed(accepted, kind, zone)
    return conform_ops.conform_feed_rows(accepted, kind, zone)


# ---------------------------------------------------------------- stored data
def bar_bulk_save(spark: SparkSession, folder: str) -> DataFrame:
    """Stored bars after applying every bar feed batch as ordinary saves."""
    return saved_store(spark, folder, BARS).bars.rows()


def tick_bulk_save(spark: SparkSession, folder: str) -> DataFrame:
    """Stored ticks after applying every tick feed batch as ordinary saves."""
    return saved_store(spark, folder, TICKS).ticks.rows()


def bar_overview_after_bulk_save(spark: SparkSession, folder: str) -> DataFrame:
    """The bar overview after the bulk save: touched series recounted."""
    return saved_store(spark, folder, BARS).bars.read_overview()


def tick_overview_after_bulk_save(spark: SparkSession, folder: str) -> DataFrame:
    """The tick overview after the bulk save: touched series recounted."""
    return saved_store(spark, folder, TICKS).ticks.read_overview()


def _increment(spark: SparkSession, folder: str, kind: SeriesKind) -> DataFrame:
    return saved_store(spark, folder, kind, stream=True).of(kind.name).read_overview()


def bar_overview_increment(spark: SparkSession, folder: str) -> DataFrame:
    """The bar overview after a save that adds only the new keys."""
    return _increment(spark, folder, BARS)


def tick_overview_increment(spark: SparkSession, folder: str) -> DataFrame:
    """The tick overview after a save that adds only the new keys."""
    return _increment(spark, folder, TICKS)


def _first_write(spark: SparkSession, folder: str, kind: SeriesKind) -> DataFrame:
    inputs = Inputs(spark, folder)
    series = list(kind.series)
    touched = overview_ops.touched_series(accepted_conformed(spark, folder, kind, distinct=False), kind)
    after = saved_store(spark, folder, kind).of(kind.name).read_overview()
    return (
        after.join(touched, series, "left_semi")
        .join(inputs[kind.overview_table].select(*series), series, "left_anti")
    )


def bar_overview_first_write(spark: SparkSession, folder: str) -> DataFrame:
    """Overview rows created for bar series the save touched but the
    overview did not list."""
    return _first_write(spark, folder, BARS)


def tick_overview_first_write(spark: SparkSession, folder: str) -> DataFrame:
    """Overview rows created for tick series the save touched but the
    overview did not list."""
    return _first_write(spark, folder, TICKS)


# ------------------------------------------------------------- batch analysis
def conform_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted bar feed messages projected onto the stored bar columns."""
    return accepted_conformed(spark, folder, BARS)


def conform_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted tick feed messages projected onto the stored tick columns."""
    return accepted_conformed(spark, folder, TICKS)


def latest_bar_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """The last write per bar key among accepted feed messages."""
    latest = merge_ops.latest_per_key(accepted_conformed(spark, folder, BARS, distinct=False), BARS, with_versions=True)
    return latest.select("symbol", "exchange", "datetime", "interval", "batch_id", "seq", *BARS.value_columns, "versions")


def latest_tick_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """The last write per tick key among accepted feed messages."""
    latest = merge_ops.latest_per_key(accepted_conformed(spark, folder, TICKS, distinct=False), TICKS, with_versions=True)
    return latest.select("symbol", "exchange", "datetime", "batch_id", "seq", *TICKS.value_columns, "versions")


def _quarantine(spark: SparkSession, folder: str, kind: SeriesKind) -> DataFrame:
    from tickvault.sources.workspace import new_run_folder

    inputs = Inputs(spark, folder)
    store = MarketStore.create(spark, new_run_folder(spark, "store"))
    store.of(kind.name).quarantine_feed(inputs.feed(kind), inputs["venues"], inputs.periods_for(kind))
    return store.of(kind.name).quarantine.read().select("batch_id", "seq", "reason")


def bar_feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every message of a rejected bar feed batch, with its reason."""
    return _quarantine(spark, folder, BARS)


def tick_feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every message of a rejected tick feed batch, with its reason."""
    return _quarantine(spark, folder, TICKS)


def _batch_report(spark: SparkSession, folder: str, kind: SeriesKind) -> DataFrame:
    inputs = Inputs(spark, folder)
    feed = inputs.feed(kind)
    reasoned = conform_ops.row_reasons(feed, kind, inputs["venues"], inputs.periods_for(kind))
    verdicts = conform_ops.batch_verdicts(reasoned)
    accepted = reasoned.join(verdicts.where(F.col("accepted")), "batch_id", "left_semi").drop("reason")
    conformed = conform_ops.conform_feed(accepted, kind)
    return merge_ops.batch_report(feed, verdicts, conformed, inputs[kind.data_table], kind)


def bar_save_batch_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per bar feed batch: accepted or not, and keys inserted and replaced."""
    return _batch_report(spark, folder, BARS)


def tick_save_batch_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per tick feed batch: accepted or not, and keys inserted and replaced."""
    return _batch_report(spark, folder, TICKS)


def bar_revision_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Value by value, what the bar feed changed in stored bars."""
    inputs = Inputs(spark, folder)
    winners = merge_ops.latest_per_key(accepted_conformed(spark, folder, BARS, distinct=False), BARS)
    changes = merge_ops.value_change_rows(inputs["bar_data"], winners, BARS)
    return changes.select("symbol", "exchange", "interval", "datetime", "column_name", "old_value", "new_value")


def tick_revision_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Which columns the tick feed changed in stored ticks."""
    inputs = Inputs(spark, folder)
    winners = merge_ops.latest_per_key(accepted_conformed(spark, folder, TICKS, distinct=False), TICKS)
    changes = merge_ops.value_changes(inputs["tick_data"], winners, TICKS)
    return changes.select("symbol", "exchange", "datetime", "changed")


# ------------------------------------------------------------ legacy overview
def _legacy_replay(spark: SparkSession, folder: str, kind: SeriesKind, stream: bool) -> DataFrame:
    inputs = Inputs(spark, folder)
    raw_accepted, _ = conform_ops.split_feed(inputs.feed(kind), kind, inputs["venues"], inputs.periods_for(kind))
    with_repeats = conform_ops.conform_feed_rows(raw_accepted, kind)
    summaries = overview_ops.legacy_batch_summaries(with_repeats, kind)
    key_first = None
    if not stream:
        key = list(kind.key)
        updated = summaries.select(*kind.series).distinct()
        feed_keys = with_repeats.groupBy(*key).agg(F.min("batch_id").alias("__first"))
        stored_keys = inputs[kind.data_table].select(*key).distinct().withColumn("__first", F.lit(None).cast("bigint"))
        all_keys = stored_keys.unionByName(feed_keys).groupBy(*key).agg(
            F.when(F.count("__first") < F.count(F.lit(1)), F.lit(None)).otherwise(F.min("__first")).alias("__first")
        )
        key_first = all_keys.join(updated, list(kind.series), "left_semi")
    return overview_ops.legacy_overview_replay(inputs[kind.overview_table], summaries, key_first, kind, stream)


def bar_reference_overview_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The bar overview a row-by-row store keeps when it maintains only the
    first row's series of each ordinary save."""
    return _legacy_replay(spark, folder, BARS, stream=False)


def tick_reference_overview_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The tick overview a row-by-row store keeps for streaming saves."""
    return _legacy_replay(spark, folder, TICKS, stream=True)


# -------------------------------------------------------------- saves by hand
def bar_split_adjustment(
    spark: SparkSession,
    folder: str,
    symbol: str = "000001",
    exchange: str = "ALPX",
    split_at: str = "2024-11-06 00:00:00",
    ratio: float = 2.0,
) -> DataFrame:
    """Save the bar feed, adjust one stock's earlier bars for a share split, and
    deliver the whole feed again, which must not undo the adjustment."""
    inputs = Inputs(spark, folder)
    bars = saved_store(spark, folder, BARS).bars
    before = (F.col("symbol") == symbol) & (F.col("exchange") == exchange) & (F.col("datetime") < F.lit(split_at).cast("timestamp_ntz"))
    prices = {c: F.col(c) / ratio for c in ("open_price", "high_price", "low_price", "close_price")}
    adjusted = bars.rows().where(before).withColumns({**prices, "volume": F.col("volume") * ratio})
    bars.save(adjusted, venues=inputs["venues"], periods=inputs["bar_periods"])
    bars.save_feed(inputs["bar_feed"], inputs["venues"], inputs["bar_periods"])
    return bars.rows()


def tick_history_import(spark: SparkSession, folder: str) -> DataFrame:
    """Save the tick feed into an empty store, then import an older store's ticks
    over it; series of unknown exchanges are left out."""
    inputs = Inputs(spark, folder)
    ticks = empty_store(spark, folder, kinds=("tick",)).ticks
    ticks.save_feed(inputs["tick_feed"], inputs["venues"])
    known = checked_broadcast(inputs["venues"].select("exchange").distinct())
    ticks.import_rows(inputs["tick_data"].join(known, "exchange", "left_semi"))
    return ticks.rows()


def minute_bars(ticks: DataFrame) -> DataFrame:
    """One-minute bars of ticks whose volume and turnover add up over each date.

    The minutes are aggregated before anything is ordered, so a window holds the
    minutes of one series and date, never its ticks.
    """
    last = F.max_by(F.struct("last_price", "open_interest", "volume", "turnover"), "datetime").alias("last")
    # date_trunc would read the zone-free time in the session's zone, which may skip an hour.
    minute = F.expr("datetime - make_dt_interval(0, 0, 0, extract(SECOND FROM datetime))")
    minutes = ticks.groupBy("symbol", "exchange", minute.alias("datetime")).agg(
        F.min_by("last_price", "datetime").alias("open_price"),
        F.max("last_price").alias("high_price"),
        F.min("last_price").alias("low_price"),
        last,
    )
    earlier = Window.partitionBy("symbol", "exchange", F.to_date("datetime")).orderBy("datetime")

    def traded(name: str):
        total = F.col(f"last.{name}")
        return F.greatest(total - F.coalesce(F.lag(total).over(earlier), F.lit(0.0)), F.lit(0.0)).alias(name)

    return minutes.select(
        "symbol",
        "exchange",
        "datetime",
        F.lit("1m").alias("interval"),
        traded("volume"),
        traded("turnover"),
        "last.open_interest",
        "open_price",
        "high_price",
        "low_price",
        F.col("last.last_price").alias("close_price"),
    )


def minute_bars_save_from_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Build one-minute bars from the stored ticks and save them over the bars."""
    bars = seeded_store(spark, folder, kinds=("bar",)).bars
    bars.save(minute_bars(Inputs(spark, folder)["tick_data"]))
    return bars.rows()
