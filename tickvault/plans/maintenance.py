"""Maintenance jobs: series deletes, re-imports, overview listing and
rebuilds, the nightly save-and-delete run, and store zone migration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.plans.common import Inputs, empty_store, seeded_store
from tickvault.operators.conform import MESSAGE
from tickvault.schemas import BARS, KINDS, TICKS, VERSION_COLUMNS, SeriesKind
from tickvault.sources.workspace import new_run_folder
from tickvault.store import MarketStore, SeriesStore


def _deleted_store(spark: SparkSession, folder: str, kind: SeriesKind) -> tuple[SeriesStore, DataFrame]:
    store = seeded_store(spark, folder, kinds=(kind.name,))
    series_store = store.of(kind.name)
    report = series_store.delete_series(Inputs(spark, folder)["series_deletes"])
    return series_store, report


# -------------------------------------------------------------------- deletes
def bar_series_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the bar series the delete requests name; rows removed per request."""
    return _deleted_store(spark, folder, BARS)[1]


def tick_series_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the tick series the delete requests name; rows removed per request."""
    return _deleted_store(spark, folder, TICKS)[1]


def bar_data_after_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Stored bars left after every bar delete."""
    return _deleted_store(spark, folder, BARS)[0].rows()


def tick_data_after_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Stored ticks left after every tick delete."""
    return _deleted_store(spark, folder, TICKS)[0].rows()


def bar_overview_after_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """The bar overview left after every bar delete."""
    return _deleted_store(spark, folder, BARS)[0].read_overview()


def tick_overview_after_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """The tick overview left after every tick delete."""
    return _deleted_store(spark, folder, TICKS)[0].read_overview()


def _reimported(spark: SparkSession, folder: str, kind: SeriesKind) -> SeriesStore:
    inputs = Inputs(spark, folder)
    store, _ = _deleted_store(spark, folder, kind)
    store.save_feed(inputs.feed(kind), inputs["venues"], inputs.periods_for(kind))
    return store


def bar_series_reimport(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the named bar series, then save the bar feed over what is left."""
    return _reimported(spark, folder, BARS).rows()


def tick_series_reimport(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the named tick series, then save the tick feed over what is left."""
    return _reimported(spark, folder, TICKS).rows()


def bar_overview_after_reimport(spark: SparkSession, folder: str) -> DataFrame:
    """The bar overview after the named series were deleted and the feed saved."""
    return _reimported(spark, folder, BARS).read_overview()


# ------------------------------------------------------------------ overviews
def _listed(spark: SparkSession, folder: str, kind: SeriesKind) -> DataFrame:
    return seeded_store(spark, folder, kinds=(kind.name,)).of(kind.name).list_overview()


def bar_overview_list(spark: SparkSession, folder: str) -> DataFrame:
    """The bar overview as listed, rebuilt first only when wholly empty."""
    return _listed(spark, folder, BARS)


def tick_overview_list(spark: SparkSession, folder: str) -> DataFrame:
    """The tick overview as listed, rebuilt first only when wholly empty."""
    return _listed(spark, folder, TICKS)


def _rebuilt(spark: SparkSession, folder: str, kind: SeriesKind) -> DataFrame:
    store = seeded_store(spark, folder, kinds=(kind.name,))
    return store.of(kind.name).rebuild_overview()


def bar_overview_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """The bar overview recomputed from the stored bars."""
    return _rebuilt(spark, folder, BARS)


def tick_overview_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """The tick overview recomputed from the stored ticks."""
    return _rebuilt(spark, folder, TICKS)


# ------------------------------------------------------------- nightly run
def combined_overviews(store: MarketStore) -> DataFrame:
    """Both overviews in one frame, keyed by ``kind`` (interval null for ticks)."""
    bars = store.bars.read_overview().select(
        F.lit("bar").alias("kind"), "symbol", "exchange", "interval", "count", "start_dt", "end_dt"
    )
    ticks = store.ticks.read_overview().select(
        F.lit("tick").alias("kind"),
        "symbol",
        "exchange",
        F.lit(None).cast("string").alias("interval"),
        "count",
        "start_dt",
        "end_dt",
    )
    return bars.unionByName(ticks)


def store_maintenance_run(spark: SparkSession, folder: str) -> DataFrame:
    """Save both feeds, then run every series delete; both overviews after."""
    inputs = Inputs(spark, folder)
    store = seeded_store(spark, folder)
    for name in ("bar", "tick"):
        kind = KINDS[name]
        store.of(name).save_feed(inputs.feed(kind), inputs["venues"], inputs.periods_for(kind))
    deletes = inputs["series_deletes"]
    for name in ("bar", "tick"):
        store.of(name).delete_series(deletes)
    return combined_overviews(store)


def local_zone_store_overview(spark: SparkSession, folder: str, zone: str = "America/New_York") -> DataFrame:
    """Fill a store kept in ``zone`` time from both feeds, open it again, and list
    its series with zone-aware start and end times."""
    inputs = Inputs(spark, folder)
    store = empty_store(spark, folder, zone=zone)
    for kind in KINDS.values():
        store.of(kind).save_feed(inputs.feed(kind), inputs["venues"], inputs.periods_for(kind))
    store = MarketStore.create(spark, store.root)
    bars, ticks = (store.of(k).list_overview(instants=True).withColumn("kind", F.lit(k)) for k in ("bar", "tick"))
    columns = ["kind", *BARS.series, "count", "start", "end"]
    return bars.select(*columns).unionByName(ticks.withColumn("interval", F.lit(None).cast("string")).select(*columns))


# ------------------------------------------------------------- zone migration
def migrate_store_zone(source: MarketStore, target: MarketStore) -> None:
    """Copy every bar and tick of ``source`` into ``target``, re-keyed from
    the source zone to the target's with its feed position, and rebuild both
    overviews there.

    Keys that meet in a repeated fall-back hour merge; the row of the later
    source time wins, as a chronological feed into the target would leave it.
    """
    from tickvault.functions.time import from_store_time, wall_to_wall
    from tickvault.operators.merge import latest_per_key

    for name in ("bar", "tick"):
        kind = KINDS[name]
        rows = source.of(name).data.read()
        moved = rows.select(
            F.lit(None).cast("bigint").alias("batch_id"),
            from_store_time(F.col("datetime"), source.zone).alias("seq"),
            *[
                wall_to_wall(F.col(c), source.zone, target.zone).alias(c) if c == "datetime" else F.col(c)
                for c in (*kind.column_names, *VERSION_COLUMNS)
            ],
        )
        winners = latest_per_key(moved, kind).drop(*MESSAGE)
        winners = winners.withColumnsRenamed(dict(zip(VERSION_COLUMNS, MESSAGE)))
        target.of(name).import_rows(winners)
        target.of(name).rebuild_overview()


def store_zone_migration(spark: SparkSession, folder: str, zone: str = "America/New_York") -> DataFrame:
    """Move a UTC store to ``zone``; the repaired overviews of both kinds."""
    source = seeded_store(spark, folder)
    target = MarketStore.create(spark, new_run_folder(spark, "store"), zone=zone, layout=source.layout)
    migrate_store_zone(source, target)
    return combined_overviews(target)
