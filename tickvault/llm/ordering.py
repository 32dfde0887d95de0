"""Running totals over groups that no single task could hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvault.llm.staging import staged


def key_of(column: str) -> Column:
    """A group key that is never null: null comes first, then all values by code point."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))


def running_total(rows: DataFrame, group: list[str], order: list[str], value: str) -> DataFrame:
    """``rows`` with ``before``: the sum of ``value`` over the rows ahead of each in
    its group.

    Rows are dealt by ranges of group and order.  Each range adds up its own rows,
    and the totals of the earlier ranges of a group are added to them, so a group of
    any size is spread over many tasks.  Group columns must not be null; rows equal in
    ``order`` should be equal in ``value``.
    """
    ranged = staged(rows.repartitionByRange(*group, *order).withColumn("range", F.spark_partition_id()), "ordered-ranges")
    earlier = Window.partitionBy(*group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ahead = staged(
        ranged.groupBy(*group, "range").agg(F.sum(value).alias("total")).select(*group, "range", F.sum("total").over(earlier).alias("ahead")),
        "range-totals",
    )
    own = Window.partitionBy(*group, "range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(value).over(own), F.lit(0)) + F.coalesce("ahead", F.lit(0))
    return ranged.join(ahead, [*group, "range"]).select(*rows.columns, before.alias("before"))
