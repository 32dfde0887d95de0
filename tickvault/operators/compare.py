"""Comparing two stores without moving rows that agree.

Each side sums up every series and day in a digest that does not depend on row order.
Only days whose digests differ are compared row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.schemas import SeriesKind


def _row_digest(columns: list[str]) -> Column:
    """A hash of the values; null counts, so a value can't change places with a null."""
    nulls = sum((F.col(c).isNull().cast("long") * F.lit(1 << k) for k, c in enumerate(columns)), F.lit(0).cast("long"))
    return F.xxhash64(*columns, nulls)


def differing_days(old: DataFrame, new: DataFrame, kind: SeriesKind) -> DataFrame:
    """Per series and ``day`` on which two sets of stored rows differ, the number of keys
    ``added`` (only in ``new``), ``removed`` (only in ``old``) and ``changed``."""
    series = list(kind.series)
    day = [*series, "day"]
    sides = [
        rows.select(*kind.key, F.to_date("datetime").alias("day"), _row_digest(kind.value_columns).alias("values")) for rows in (old, new)
    ]
    digests = [
        side.groupBy(*day).agg(
            F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64("datetime", "values")), F.bit_xor(F.xxhash64("values", "datetime"))).alias(name)
        )
        for side, name in zip(sides, ("of_old", "of_new"))
    ]
    differing = digests[0].join(digests[1], day, "full_outer").where(~F.col("of_old").eqNullSafe(F.col("of_new"))).select(*day)
    tagged = [side.join(differing, day, "left_semi").withColumn("is_new", F.lit(is_new)) for side, is_new in zip(sides, (False, True))]
    keys = tagged[0].unionByName(tagged[1]).groupBy(*kind.key, "day").agg(
        F.max(F.when(~F.col("is_new"), F.col("values"))).alias("was"), F.max(F.when(F.col("is_new"), F.col("values"))).alias("is")
    )
    return (
        keys.groupBy(*day)
        .agg(
            F.count(F.when(F.col("was").isNull(), 1)).alias("added"),
            F.count(F.when(F.col("is").isNull(), 1)).alias("removed"),
            F.count(F.when(F.col("was") != F.col("is"), 1)).alias("changed"),
        )
        .where("added + removed + changed > 0")
    )
