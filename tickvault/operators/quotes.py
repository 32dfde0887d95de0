"""Questions about the order of quotes: which one was in force, and which stood still.

Both need ticks in time order, and one busy series can hold a good part of all ticks.
So a series is cut into time slices that are ordered on their own, and what has to cross a
border, the last tick or the border runs of a slice, is passed on in a second, small step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INSTRUMENT = ["symbol", "exchange"]
QUOTE = ["last_price", "bid_price_1", "ask_price_1", "bid_volume_1", "ask_volume_1"]


def _slice(datetime: str) -> Column:
    """The hour of a zone-free time, counted without any time zone."""
    return F.timestamp_diff("HOUR", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), F.col(datetime))


def opening_quotes(bars: DataFrame, ticks: DataFrame) -> DataFrame:
    """Every bar's key with the latest tick of its instrument before the bar's time:
    ``quote_dt`` and the ``QUOTE`` columns, null if there is none.

    A tick at exactly the bar's time belongs to the bar.
    """
    tick = ticks.select(*INSTRUMENT, "datetime", F.struct(F.col("datetime").alias("quote_dt"), *QUOTE).alias("tick"))
    bar = bars.select(*INSTRUMENT, "datetime", "interval", F.lit(None).cast(tick.schema["tick"].dataType).alias("tick"), F.lit(True).alias("is_bar"))
    tick = tick.select(*INSTRUMENT, "datetime", F.lit(None).cast("string").alias("interval"), "tick", F.lit(False).alias("is_bar"))
    both = bar.unionByName(tick).withColumn("slice", _slice("datetime"))

    sliced = both.groupBy(*INSTRUMENT, "slice").agg(F.max_by("tick", F.when(~F.col("is_bar"), F.col("datetime"))).alias("last"))
    earlier = Window.partitionBy(*INSTRUMENT).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = sliced.select(*INSTRUMENT, "slice", F.last("last", ignorenulls=True).over(earlier).alias("carried"))

    own = Window.partitionBy(*INSTRUMENT, "slice").orderBy("datetime", F.desc("is_bar")).rowsBetween(Window.unboundedPreceding, 0)
    seen = both.withColumn("seen", F.last("tick", ignorenulls=True).over(own)).where("is_bar")
    return (
        seen.join(carried, [*INSTRUMENT, "slice"])
        .withColumn("quote", F.coalesce("seen", "carried"))
        .select(*INSTRUMENT, "interval", "datetime", "quote.*")
    )


def stuck_quotes(ticks: DataFrame, least: int = 5) -> DataFrame:
    """Runs of at least ``least`` ticks in a row with equal best bid and best ask:
    ``start_dt``, ``end_dt``, ``ticks`` and the two prices.  Time between ticks does not
    end a run."""
    prices = ["bid_price_1", "ask_price_1"]
    own = Window.partitionBy(*INSTRUMENT, "slice").orderBy("datetime")
    moved = F.coalesce(~F.struct(*prices).eqNullSafe(F.lag(F.struct(*prices)).over(own)), F.lit(True))
    runs = (
        ticks.select(*INSTRUMENT, "datetime", *prices, _slice("datetime").alias("slice"))
        .withColumn("moved", moved.cast("int"))
        .withColumn("run", F.sum("moved").over(own))
        .groupBy(*INSTRUMENT, "slice", "run", *prices)
        .agg(F.min("datetime").alias("start_dt"), F.max("datetime").alias("end_dt"), F.count(F.lit(1)).alias("ticks"))
        .withColumn("runs", F.max("run").over(Window.partitionBy(*INSTRUMENT, "slice")))
    )
    columns = [*INSTRUMENT, "start_dt", "end_dt", "ticks", *prices]
    inside = runs.where("run > 1 AND run < runs").select(*columns)
    # Only the first and the last run of a slice can go on in another one.
    series = Window.partitionBy(*INSTRUMENT).orderBy("start_dt")
    same = F.struct(*prices).eqNullSafe(F.lag(F.struct(*prices)).over(series)) & (F.lag("slice").over(series) < F.col("slice"))
    joined = (
        runs.where("run = 1 OR run = runs")
        .withColumn("new", (~F.coalesce(same, F.lit(False))).cast("int"))
        .withColumn("chain", F.sum("new").over(series))
        .groupBy(*INSTRUMENT, "chain", *prices)
        .agg(F.min("start_dt").alias("start_dt"), F.max("end_dt").alias("end_dt"), F.sum("ticks").alias("ticks"))
    )
    return inside.unionByName(joined.select(*columns)).where(F.col("ticks") >= least)


def price_spikes(ticks: DataFrame, deviations: float = 8.9, share: float = 0.01) -> DataFrame:
    """Ticks whose price is farther from the median of their series and day than
    ``deviations`` times the median distance, and than ``share`` of the median.

    Medians are exact; tasks send counts of distinct prices, not ticks.  A distance that
    equals a limit up to rounding is not above it.
    """
    day = [*INSTRUMENT, "day"]
    priced = ticks.select(*INSTRUMENT, "datetime", "last_price", F.to_date("datetime").alias("day"))
    medians = priced.groupBy(*day).agg(F.median("last_price").alias("median_price"))
    apart = priced.join(medians, day).withColumn("distance", F.abs(F.col("last_price") - F.col("median_price")))
    spread = apart.groupBy(*day).agg(F.median("distance").alias("median_deviation"))
    rounding = 1e-9 * F.abs("median_price")
    limit = F.greatest(deviations * F.col("median_deviation"), share * F.abs("median_price"))
    return apart.join(spread, day).where(F.col("distance") > limit + rounding).select(
        *INSTRUMENT, "datetime", "last_price", "median_price", "median_deviation"
    )
