"""Whole-series deletes.

Deletes apply in ``(requested_at, delete_id)`` order.  The first delete of a
series removes all its stored rows and reports their number; any later delete
of the same series finds nothing and reports 0, as does a delete of a series
that never existed.  So the removed counts are one aggregate over the stored
rows of the named series plus a rank over the (small) delete list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault.operators.overview import series_stats
from tickvault.schemas import SeriesKind


def deletes_of_kind(deletes: DataFrame, kind: SeriesKind) -> DataFrame:
    """The delete requests for this kind, with only its series columns."""
    return deletes.where(F.col("kind") == F.lit(kind.name)).select("delete_id", "requested_at", *kind.series)


def delete_targets(deletes: DataFrame, kind: SeriesKind) -> DataFrame:
    """The distinct series named by the deletes of this kind."""
    return deletes_of_kind(deletes, kind).select(*kind.series).distinct()


def removed_counts(deletes: DataFrame, stored_of_targets: DataFrame, kind: SeriesKind) -> DataFrame:
    """Per delete of this kind: its series and ``removed``, the rows still
    stored when it applied."""
    series = list(kind.series)
    mine = deletes_of_kind(deletes, kind)
    order = Window.partitionBy(*series).orderBy(F.col("requested_at").asc_nulls_last(), F.col("delete_id"))
    ranked = mine.withColumn("__rank", F.row_number().over(order))
    counts = series_stats(stored_of_targets, kind).select(*series, "count")
    return ranked.join(counts, series, "left").select(
        "delete_id",
        *series,
        F.when(F.col("__rank") == 1, F.coalesce(F.col("count"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("removed"),
    )
