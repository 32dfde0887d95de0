"""A sweep of trading rules over stored bars: every setting on every series.

One busy series can hold a good part of all bars, so a series is cut into blocks of bars
that are tested on their own.  A block also gets the last bars before it, which its first
moving averages need, and the first one after it.  What it can't know, the position it
starts with, only shifts its result by the price move up to its first signal; blocks
therefore report a few sums, and a second, small step carries positions across them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvault.schemas import BARS

BLOCK_BARS = 4096
SERIES = list(BARS.series)


def _in_blocks(bars: DataFrame, before: int) -> DataFrame:
    """Bars with their ``place`` in the series (from 0), once for each ``block`` that needs them.

    Places come from the number of bars a day, so no series is ordered in one task."""
    daily = bars.select(*SERIES, "datetime", F.col("close_price").alias("close"), F.to_date("datetime").alias("day"))
    days = Window.partitionBy(*SERIES).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = daily.groupBy(*SERIES, "day").count().select(*SERIES, "day", F.coalesce(F.sum("count").over(days), F.lit(0)).alias("earlier"))
    in_day = F.row_number().over(Window.partitionBy(*SERIES, "day").orderBy("datetime")) - 1
    placed = daily.withColumn("in_day", in_day).join(earlier, [*SERIES, "day"]).withColumn("place", F.col("earlier") + F.col("in_day"))
    own = F.floor(F.col("place") / BLOCK_BARS)
    first, last = F.floor((F.col("place") - 1) / BLOCK_BARS), F.floor((F.col("place") + before) / BLOCK_BARS)
    blocks = F.explode(F.sequence(F.greatest(first, F.lit(0)), last))
    return placed.select(*SERIES, "place", "close", own.alias("own"), blocks.alias("block"))


def _signal(sums: str, place: Column, fast: int, slow: int, order) -> Column:
    """1 where the fast average is above the slow one, -1 below, null where they are
    equal up to rounding or too few bars came before."""

    def mean(bars: int) -> Column:
        return (F.col(sums) - F.coalesce(F.lag(sums, bars).over(order), F.lit(0.0))) / bars

    apart, least = mean(fast) - mean(slow), 1e-9 * F.abs("close")
    return F.when(place >= slow - 1, F.when(apart > least, 1).when(apart < -least, -1))


def average_crossings(bars: DataFrame, fast: tuple[int, ...] = (5, 10, 20), slow: tuple[int, ...] = (30, 60, 120)) -> DataFrame:
    """Result of holding each series long while its fast moving average of closes is above
    the slow one, and short while it is below, for every pair of lengths.

    Returns the series, ``fast``, ``slow``, ``bars`` (its length), ``trades`` (changes of
    position) and ``profit`` (price moves earned, rounded to 4 decimals).  The position
    starts at 0 and stays while the averages are equal.
    """
    pairs = [(f, s) for f in fast for s in slow]
    order = Window.partitionBy(*SERIES, "block").orderBy("place")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    is_own = F.col("own") == F.col("block")
    rows = _in_blocks(bars, max(slow)).withColumns(
        {"total": F.sum("close").over(so_far), "move": F.coalesce(F.lead("close").over(order) - F.col("close"), F.lit(0.0))}
    )
    rows = rows.withColumns({f"signal_{f}_{s}": F.when(is_own, _signal("total", F.col("place"), f, s, order)) for f, s in pairs})
    rows = rows.withColumns({f"held_{f}_{s}": F.last(f"signal_{f}_{s}", ignorenulls=True).over(so_far) for f, s in pairs})
    rows = rows.withColumns({f"was_{f}_{s}": F.lag(f"held_{f}_{s}").over(order) for f, s in pairs})

    def outcome(f: int, s: int) -> Column:
        held, was = F.col(f"held_{f}_{s}"), F.col(f"was_{f}_{s}")
        place = F.when(held.isNotNull(), F.col("place"))
        return F.struct(
            F.lit(f).alias("fast"), F.lit(s).alias("slow"),
            F.sum(F.coalesce(held * F.col("move"), F.lit(0.0))).alias("earned"),
            F.sum(F.when(held.isNull(), F.col("move")).otherwise(0.0)).alias("move_before"),
            F.count(F.when(held != was, 1)).alias("changes"),
            F.min_by(held, place).alias("first"), F.max_by(held, place).alias("last"),
        )  # fmt: one line per group of sums

    blocks = (
        rows.where(is_own)
        .groupBy(*SERIES, "block")
        .agg(F.count(F.lit(1)).alias("bars"), F.array(*[outcome(f, s) for f, s in pairs]).alias("outcomes"))
        .select(*SERIES, "block", "bars", F.inline("outcomes"))
    )
    earlier = Window.partitionBy(*SERIES, "fast", "slow").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.last("last", ignorenulls=True).over(earlier), F.lit(0))
    turned = F.coalesce((F.col("first") != F.col("carried")).cast("int"), F.lit(0))
    return (
        blocks.withColumn("carried", carried)
        .groupBy(*SERIES, "fast", "slow")
        .agg(
            F.sum("bars").alias("bars"),
            F.sum(F.col("changes") + turned).alias("trades"),
            F.round(F.sum(F.col("earned") + F.col("carried") * F.col("move_before")), 4).alias("profit"),
        )
    )
