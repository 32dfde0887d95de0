"""Read-only jobs over the stored tables and feeds: overview drift, row
counts, the series catalogue, unknown codes, key estimates, time zone checks,
holes in the history.

All but the last run directly on the exported tables; each is a handful of aggregates
and joins, with partial aggregation before every shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickvault.functions.codes import unknown_code_rows
from tickvault.functions.time import from_store_time, to_store_time, wall_to_wall
from tickvault.operators import overview as overview_ops
from tickvault.plans.common import Inputs
from tickvault.plans.saves import saved_store
from tickvault.schemas import BARS, TICKS, SeriesKind

NEW_YORK = "America/New_York"


def _drift(spark: SparkSession, folder: str, kind: SeriesKind) -> DataFrame:
    inputs = Inputs(spark, folder)
    return overview_ops.drift_audit(inputs[kind.overview_table], inputs[kind.data_table], kind)


def bar_overview_drift_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Bar series where the stored overview and the stored bars disagree."""
    return _drift(spark, folder, BARS)


def tick_overview_drift_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Tick series where the stored overview and the stored ticks disagree."""
    return _drift(spark, folder, TICKS)


def series_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows per bar series and per tick series."""
    inputs = Inputs(spark, folder)
    bars = inputs["bar_data"].groupBy("symbol", "exchange", "interval").agg(F.count(F.lit(1)).alias("rows"))
    ticks = inputs["tick_data"].groupBy("symbol", "exchange").agg(F.count(F.lit(1)).alias("rows"))
    return bars.select(F.lit("bar").alias("kind"), "symbol", "exchange", "interval", "rows").unionByName(
        ticks.select(
            F.lit("tick").alias("kind"), "symbol", "exchange", F.lit(None).cast("string").alias("interval"), "rows"
        )
    )


def series_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """One line per instrument and exchange across bar and tick storage."""
    inputs = Inputs(spark, folder)
    per_interval = inputs["bar_data"].groupBy("symbol", "exchange", "interval").agg(
        F.count(F.lit(1)).alias("n"), F.min("datetime").alias("lo"), F.max("datetime").alias("hi")
    )
    bars = per_interval.groupBy("symbol", "exchange").agg(
        F.sort_array(F.collect_list("interval")).alias("intervals"),
        F.sum("n").alias("bar_rows"),
        F.min("lo").alias("bar_lo"),
        F.max("hi").alias("bar_hi"),
    )
    ticks = inputs["tick_data"].groupBy("symbol", "exchange").agg(
        F.count(F.lit(1)).alias("tick_rows"), F.min("datetime").alias("tick_lo"), F.max("datetime").alias("tick_hi")
    )
    return bars.join(ticks, ["symbol", "exchange"], "full_outer").select(
        "symbol",
        "exchange",
        F.coalesce(F.col("intervals"), F.array().cast("array<string>")).alias("intervals"),
        F.coalesce(F.col("bar_rows"), F.lit(0)).cast("bigint").alias("bar_rows"),
        F.coalesce(F.col("tick_rows"), F.lit(0)).cast("bigint").alias("tick_rows"),
        F.least("bar_lo", "tick_lo").alias("first_dt"),
        F.greatest("bar_hi", "tick_hi").alias("last_dt"),
    )


def unknown_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Exchange and interval codes that the known code lists lack."""
    inputs = Inputs(spark, folder)
    checks = [
        (name, "exchange", "venues", "exchange")
        for name in ("bar_feed", "tick_feed", "bar_data", "tick_data", "bar_overview", "tick_overview")
    ] + [(name, "interval", "bar_periods", "interval") for name in ("bar_feed", "bar_data", "bar_overview")]
    parts = []
    for table, column, codes, code_column in checks:
        counted = inputs[table].groupBy(F.col(column).alias("code")).agg(F.count(F.lit(1)).alias("rows"))
        unknown = unknown_code_rows(counted, "code", inputs[codes], code_column)
        parts.append(unknown.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "code", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", "code", F.col("rows").cast("bigint").alias("rows"))


def tick_feed_key_estimate(spark: SparkSession, folder: str, sketch_bits: int = 14) -> DataFrame:
    """Approximate distinct tick keys each series brings in the feed, from a
    sketch per series that is exact for small series and about 1% off for large."""
    feed = Inputs(spark, folder)["tick_feed"]
    valid = feed.where(F.col("symbol").isNotNull() & F.col("exchange").isNotNull() & F.col("datetime").isNotNull())
    return valid.groupBy("symbol", "exchange").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.unix_micros("datetime"), sketch_bits)).cast("double").alias("est_keys")
    )


def from_store_time_job(spark: SparkSession, folder: str, zone: str = NEW_YORK) -> DataFrame:
    """Stored bar times read as ``zone`` wall clock, as epoch microseconds."""
    bars = Inputs(spark, folder)["bar_data"]
    return bars.select("symbol", "exchange", "interval", "datetime", from_store_time("datetime", zone).alias("epoch_micros"))


def to_store_time_job(spark: SparkSession, folder: str, zone: str = NEW_YORK) -> DataFrame:
    """Feed instants of both feeds as ``zone`` wall-clock times."""
    inputs = Inputs(spark, folder)
    parts = []
    for feed_name, label in (("bar_feed", "bar"), ("tick_feed", "tick")):
        feed = inputs[feed_name].where(F.col("datetime").isNotNull())
        parts.append(
            feed.select(
                F.lit(label).alias("feed"), "batch_id", "seq", to_store_time("datetime", zone).alias("store_datetime")
            ).dropDuplicates(["feed", "batch_id", "seq"])
        )
    return parts[0].unionByName(parts[1])


def store_zone_collisions(spark: SparkSession, folder: str, zone: str = NEW_YORK) -> DataFrame:
    """Stored keys of a UTC store that would merge in a ``zone`` store."""
    inputs = Inputs(spark, folder)
    parts = []
    for kind in (BARS, TICKS):
        data = inputs[kind.data_table].select(
            *kind.series, "datetime", wall_to_wall("datetime", "UTC", zone).alias("ny_datetime")
        )
        interval = F.col("interval") if "interval" in kind.series else F.lit(None).cast("string")
        grouped = data.groupBy(*kind.series, "ny_datetime").agg(
            F.count(F.lit(1)).alias("keys"), F.min("datetime").alias("first_utc"), F.max("datetime").alias("last_utc")
        )
        parts.append(
            grouped.where(F.col("keys") >= 2).select(
                F.lit(kind.name).alias("kind"),
                "symbol",
                "exchange",
                interval.alias("interval"),
                "ny_datetime",
                F.col("keys").cast("bigint").alias("keys"),
                "first_utc",
                "last_utc",
            )
        )
    return parts[0].unionByName(parts[1])


def missing_bars(bars: DataFrame) -> DataFrame:
    """Holes in the history of each series: runs of times at which other series
    of its exchange and interval have bars and it has none.

    Times are numbered once per exchange and interval; a series then misses
    whatever its own neighbouring bars skip, so no missing row is ever made.
    """
    market, series = Window.partitionBy("exchange", "interval").orderBy("datetime"), list(BARS.series)
    times = bars.select("exchange", "interval", "datetime").distinct()
    times = times.select(
        "*",
        F.row_number().over(market).alias("n"),
        F.lag("datetime").over(market).alias("before"),
        F.lead("datetime").over(market).alias("after"),
    )
    own = Window.partitionBy(*series).orderBy("datetime")
    return (
        bars.select(*series, "datetime")
        .join(times, ["exchange", "interval", "datetime"])
        .select(
            *series,
            F.lag("after").over(own).alias("gap_start"),
            F.col("before").alias("gap_end"),
            (F.col("n") - F.lag("n").over(own) - 1).cast("bigint").alias("missing"),
        )
        .where("missing > 0")
    )


def bar_backfill_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The holes in the stored bar history after the feed was saved."""
    return missing_bars(saved_store(spark, folder, BARS).bars.rows())
