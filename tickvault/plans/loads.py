"""Load jobs: single range loads, many loads at once, and read planning.

Single loads run against a store, so they read only the partitions their range can
touch.  Tables of requests are answered straight from the exported rows in one
join, without a store.  The parameters of the single loads are those of the jobs' standing
use: the busiest instrument's hourly bars and ticks over one trading week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.operators import ranges
from tickvault.plans.common import Inputs, seeded_store
from tickvault.plans.saves import saved_store
from tickvault.schemas import BARS, TICKS, SeriesKind
from tickvault.sources.layout import Layout

# The instrument and ranges the standing single-load jobs read.
SYMBOL = "000001"
EXCHANGE = "ALPX"
BAR_INTERVAL = "1h"
WEEK_START = "2024-11-04 00:00:00"
WEEK_END = "2024-11-08 00:00:00"
TICK_WEEK_START = "2024-10-21 00:00:00"
TICK_WEEK_END = "2024-10-25 00:00:00"
# The same bar week given as instants in the venue's zone (UTC+08:00).
AWARE_START = "2024-11-04 09:00:00+08:00"
AWARE_END = "2024-11-08 08:00:00+08:00"


def bar_range_load(spark: SparkSession, folder: str) -> DataFrame:
    """One week of the busiest instrument's hourly bars, tagged ``DB``."""
    store = seeded_store(spark, folder, kinds=("bar",), with_overview=False)
    return store.load_bar_data(SYMBOL, EXCHANGE, BAR_INTERVAL, WEEK_START, WEEK_END)


def bar_range_load_aware_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """The same kind of load with bounds given as zone-aware instants."""
    store = seeded_store(spark, folder, kinds=("bar",), with_overview=False)
    return store.load_bar_data(SYMBOL, EXCHANGE, BAR_INTERVAL, AWARE_START, AWARE_END)


def tick_range_load(spark: SparkSession, folder: str) -> DataFrame:
    """One week of the busiest instrument's ticks, tagged ``DB``."""
    store = seeded_store(spark, folder, kinds=("tick",), with_overview=False)
    return store.load_tick_data(SYMBOL, EXCHANGE, TICK_WEEK_START, TICK_WEEK_END)


def _requests(spark: SparkSession, folder: str, kind: SeriesKind) -> DataFrame:
    req = Inputs(spark, folder)["range_requests"].where(F.col("kind") == F.lit(kind.name))
    return req.select("request_id", *kind.series, "start_dt", "end_dt")


def _exported(spark: SparkSession, folder: str, kind: SeriesKind) -> DataFrame:
    """The exported rows with the partition columns that request joins use."""
    return Layout().with_partition_columns(kind, Inputs(spark, folder)[kind.data_table])


def bar_range_load_many(spark: SparkSession, folder: str) -> DataFrame:
    """Every bar range request answered in one pass."""
    return ranges.load_many(_exported(spark, folder, BARS), _requests(spark, folder, BARS), BARS, Layout())


def bar_range_load_many_zone_aware(spark: SparkSession, folder: str) -> DataFrame:
    """Every bar range request whose bounds are wall-clock times of a named zone
    (store time where the zone is null), answered in one pass."""

    def bound(name: str):
        return F.coalesce(F.convert_timezone(F.col("zone"), F.lit("UTC"), F.col(name)), F.col(name))

    requests = Inputs(spark, folder)["zoned_range_requests"].where(F.col("kind") == F.lit(BARS.name))
    requests = requests.select(
        "request_id", *BARS.series, bound("start_local").alias("start_dt"), bound("end_local").alias("end_dt")
    )
    store = seeded_store(spark, folder, kinds=("bar",), with_overview=False)
    return store.bars.load_many(requests, instants=True)


def tick_range_load_many(spark: SparkSession, folder: str) -> DataFrame:
    """Every tick range request answered in one pass."""
    return ranges.load_many(_exported(spark, folder, TICKS), _requests(spark, folder, TICKS), TICKS, Layout())


def bar_range_load_many_after_save(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the bar feed, then answer every bar range request."""
    store = saved_store(spark, folder, BARS)
    return store.bars.load_many(_requests(spark, folder, BARS))


def tick_range_load_many_after_save(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the tick feed, then answer every tick range request."""
    store = saved_store(spark, folder, TICKS)
    return store.ticks.load_many(_requests(spark, folder, TICKS))


def flagship_bar_load(spark: SparkSession, folder: str) -> DataFrame:
    """Save the bar feed, then load one week of hourly bars from the
    written store, read afresh."""
    store = saved_store(spark, folder, BARS)
    return store.load_bar_data(SYMBOL, EXCHANGE, BAR_INTERVAL, WEEK_START, WEEK_END).drop("gateway_name")


def flagship_tick_load(spark: SparkSession, folder: str) -> DataFrame:
    """Save the tick feed, then load one week of the busiest series."""
    store = saved_store(spark, folder, TICKS)
    return store.load_tick_data(SYMBOL, EXCHANGE, WEEK_START, WEEK_END).drop("gateway_name")


def range_request_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many stored rows each range request would return."""
    requests = Inputs(spark, folder)["range_requests"]
    bars, ticks = (
        ranges.request_counts(_exported(spark, folder, kind), _requests(spark, folder, kind), kind, Layout())
        for kind in (BARS, TICKS)
    )
    counts = bars.unionByName(ticks)
    return requests.select("request_id", "kind").join(counts, "request_id", "left").select(
        "request_id", "kind", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )
