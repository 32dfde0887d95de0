"""Jobs for backtests and data checks over a store's bars and ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.operators import backtest, compare, conform, quotes
from tickvault.plans.common import Inputs, empty_store, seeded_store
from tickvault.plans.saves import saved_store
from tickvault.schemas import BARS, TICKS
from tickvault.sources.history import VersionHistory
from tickvault.sources.workspace import new_run_folder


def recorded_bars(spark: SparkSession, folder: str) -> VersionHistory:
    """A history of the stored bars and of every accepted bar feed batch."""
    inputs = Inputs(spark, folder)
    history = VersionHistory(spark, new_run_folder(spark, "bar-history"), BARS, empty_store(spark, folder, ("bar",)).layout)
    unknown = {"batch_id": F.lit(None).cast("bigint"), "seq": F.lit(None).cast("bigint"), "received_at": F.lit(None).cast("timestamp")}
    history.extend(inputs["bar_data"].withColumns(unknown))
    accepted, _ = conform.split_feed(inputs["bar_feed"], BARS, inputs["venues"], inputs["bar_periods"])
    history.extend(conform.conform_feed_rows(accepted, BARS, keep=("received_at",)))
    return history


def bar_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every bar, with the batches between which it held."""
    columns = [*BARS.series, "datetime", *BARS.value_columns, "known_from", "received_at", "known_until"]
    return recorded_bars(spark, folder).versions().select(*columns)


def market_snapshot(spark: SparkSession, folder: str, moment: str = "2024-10-23 05:00:00") -> DataFrame:
    """The last stored tick of every series at one moment."""
    ticks = seeded_store(spark, folder, kinds=("tick",), with_overview=False).ticks
    ticks.rebuild_overview()
    return ticks.snapshot(moment)


def bar_opening_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored bar with the quote in force when it opened, after both feeds."""
    return quotes.opening_quotes(saved_store(spark, folder, BARS).bars.rows(), saved_store(spark, folder, TICKS).ticks.rows())


def tick_stuck_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Quotes that stood still over at least five stored ticks, after the feed."""
    return quotes.stuck_quotes(saved_store(spark, folder, TICKS).ticks.rows())


def tick_price_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Stored ticks whose price lies far from the rest of their day, after the feed."""
    return quotes.price_spikes(saved_store(spark, folder, TICKS).ticks.rows())


def tick_price_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """The tick overview's counts with quantiles of each series' prices, from sketches that
    were made before the feed was saved and kept current by the save."""
    inputs, ticks = Inputs(spark, folder), seeded_store(spark, folder, kinds=("tick",)).ticks
    ticks.prices.start()
    ticks.save_feed(inputs["tick_feed"], inputs["venues"])
    ticks.rebuild_overview()
    return ticks.price_overview(price_p01=0.01, price_p50=0.5, price_p99=0.99)


def strategy_parameter_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Results of nine moving average strategies on every series of bars."""
    return backtest.average_crossings(Inputs(spark, folder)["bar_data"])


def store_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Days of each series on which the exported tables differ from the store after both
    feeds were saved and the series deletes ran."""
    inputs, parts = Inputs(spark, folder), []
    for kind in (BARS, TICKS):
        now = saved_store(spark, folder, kind).of(kind)
        now.delete_series(inputs["series_deletes"])
        days = compare.differing_days(inputs[kind.data_table], now.rows(), kind).withColumn("kind", F.lit(kind.name))
        if "interval" not in kind.series:
            days = days.withColumn("interval", F.lit(None).cast("string"))
        parts.append(days.select("kind", *BARS.series, "day", "added", "removed", "changed"))
    return parts[0].unionByName(parts[1])
