"""Per-series overviews: row count and first and last timestamp.

The overview is a small table maintained next to the data so that listing
series never scans the data.  Every function here is a plain aggregate or
join; per-series aggregates run as partial plus final hash aggregates, so a
hot series is combined map-side and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.schemas import SeriesKind


def overview_columns(kind: SeriesKind) -> list[str]:
    return [*kind.series, "count", "start_dt", "end_dt"]


def series_stats(data: DataFrame, kind: SeriesKind) -> DataFrame:
    """``count``, ``start_dt`` and ``end_dt`` of every series in ``data``."""
    return data.groupBy(*kind.series).agg(
        F.count(F.lit(1)).cast("bigint").alias("count"),
        F.min("datetime").alias("start_dt"),
        F.max("datetime").alias("end_dt"),
    )


def touched_series(rows: DataFrame, kind: SeriesKind) -> DataFrame:
    return rows.select(*kind.series).distinct()


def replace_rows(overview: DataFrame, fresh: DataFrame, kind: SeriesKind) -> DataFrame:
    """``overview`` with the rows of ``fresh``'s series replaced by ``fresh``."""
    series = list(kind.series)
    kept = overview.join(fresh.select(*series), series, "left_anti")
    return kept.select(*overview_columns(kind)).unionByName(fresh.select(*overview_columns(kind)))


def recount(overview: DataFrame, stored_of_touched: DataFrame, touched: DataFrame, kind: SeriesKind) -> DataFrame:
    """Recount the touched series from their stored rows; keep all other
    overview rows as they are.  A touched series left with no rows loses its
    row."""
    series = list(kind.series)
    stats = series_stats(stored_of_touched, kind)
    kept = overview.join(touched, series, "left_anti")
    return kept.select(*overview_columns(kind)).unionByName(stats.select(*overview_columns(kind)))


def increment(overview: DataFrame, inserted: DataFrame, first_write_stats: DataFrame, kind: SeriesKind) -> DataFrame:
    """Apply new keys to the overview without rescanning stored history.

    ``inserted`` holds the keys that a save added (not those it replaced).
    A listed series gets its count raised by its new keys and its bounds
    widened to cover them; a touched series without a row takes its row from
    ``first_write_stats`` (a count over its stored rows).  All other rows are
    copied unchanged.
    """
    series = list(kind.series)
    delta = inserted.groupBy(*series).agg(
        F.count(F.lit(1)).alias("__n"),
        F.min("datetime").alias("__lo"),
        F.max("datetime").alias("__hi"),
    )
    updated = overview.join(delta, series, "left").select(
        *series,
        (F.col("count") + F.coalesce(F.col("__n"), F.lit(0))).cast("bigint").alias("count"),
        F.least(F.col("start_dt"), F.col("__lo")).alias("start_dt"),
        F.greatest(F.col("end_dt"), F.col("__hi")).alias("end_dt"),
    )
    new_rows = first_write_stats.join(overview.select(*series), series, "left_anti")
    return updated.unionByName(new_rows.select(*overview_columns(kind)))


def drift_audit(overview: DataFrame, data: DataFrame, kind: SeriesKind) -> DataFrame:
    """Series where the stored overview and the data disagree.

    ``issue`` is ``missing_row`` (data, no overview row), ``orphan_row``
    (overview row, no data) or ``wrong_values``.
    """
    series = list(kind.series)
    actual = series_stats(data, kind).select(
        *series,
        F.col("count").alias("actual_count"),
        F.col("start_dt").alias("actual_start"),
        F.col("end_dt").alias("actual_end"),
        F.lit(True).alias("__has_data"),
    )
    stored = overview.select(
        *series,
        F.col("count").cast("bigint").alias("stored_count"),
        F.col("start_dt").alias("stored_start"),
        F.col("end_dt").alias("stored_end"),
        F.lit(True).alias("__has_row"),
    )
    both = stored.join(actual, series, "full_outer")
    issue = (
        F.when(F.col("__has_row").isNull(), F.lit("missing_row"))
        .when(F.col("__has_data").isNull(), F.lit("orphan_row"))
        .when(
            ~F.col("stored_count").eqNullSafe(F.col("actual_count"))
            | ~F.col("stored_start").eqNullSafe(F.col("actual_start"))
            | ~F.col("stored_end").eqNullSafe(F.col("actual_end")),
            F.lit("wrong_values"),
        )
    )
    return both.select(
        *series,
        issue.alias("issue"),
        "stored_count",
        "stored_start",
        "stored_end",
        "actual_count",
        "actual_start",
        "actual_end",
    ).where(F.col("issue").isNotNull())


def legacy_batch_summaries(conformed_with_repeats: DataFrame, kind: SeriesKind) -> DataFrame:
    """Per accepted batch, what a row-by-row store reading the batch in
    ``seq`` order sees: the series of its first row, its row count ``n``
    (repeats included) and the times ``f`` and ``l`` of its first and last
    row."""
    first = F.min_by(F.struct(*[F.col(c) for c in kind.series], F.col("datetime")), F.col("seq"))
    last = F.max_by(F.col("datetime"), F.col("seq"))
    agg = conformed_with_repeats.groupBy("batch_id").agg(
        first.alias("__first"), last.alias("l"), F.count(F.lit(1)).alias("n")
    )
    return agg.select(
        "batch_id",
        *[F.col(f"__first.{c}").alias(c) for c in kind.series],
        F.col("__first.datetime").alias("f"),
        "l",
        "n",
    )


def legacy_overview_replay(
    overview: DataFrame,
    summaries: DataFrame,
    key_first_batch: DataFrame | None,
    kind: SeriesKind,
    stream: bool,
) -> DataFrame:
    """The overview a row-by-row store keeps when only the first row's
    series of each batch is maintained.

    For every updated series the batches that name it are folded in
    ``batch_id`` order.  A series without a row is inserted from its first
    batch as ``(n, f, l)``.  After that, an ordinary save (``stream=False``)
    sets ``count`` to the series' stored rows after the batch and widens the
    bounds to ``f`` and ``l``; a streaming save adds ``n`` and moves
    ``end_dt`` to ``l`` whatever its order.  Since every step is a count, a
    least, a greatest or a last value, the fold is one aggregate per series.

    ``key_first_batch`` (ordinary saves only) has one row per stored key of
    the updated series with ``__first``: the batch that first stored it, or
    null for keys stored before the feed.
    """
    series = list(kind.series)
    by_series = summaries.groupBy(*series).agg(
        F.min("batch_id").alias("__b0"),
        F.max("batch_id").alias("__b_last"),
        F.min_by(F.struct("n", "f", "l"), F.col("batch_id")).alias("__first"),
        F.max_by(F.col("l"), F.col("batch_id")).alias("__l_last"),
        F.min("f").alias("__f_min"),
        F.max("l").alias("__l_max"),
        F.sum("n").alias("__n_sum"),
        F.count(F.lit(1)).alias("__batches"),
    )
    old = overview.select(
        *series,
        F.col("count").alias("__count"),
        F.col("start_dt").alias("__start"),
        F.col("end_dt").alias("__end"),
        F.lit(True).alias("__listed"),
    )
    j = by_series.join(old, series, "left")
    listed = F.col("__listed").isNotNull()
    if stream:
        count = F.when(listed, F.col("__count") + F.col("__n_sum")).otherwise(F.col("__n_sum"))
        start = F.when(listed, F.col("__start")).otherwise(F.col("__first.f"))
        end = F.col("__l_last")
    else:
        if key_first_batch is None:
            raise ValueError("ordinary saves need the first batch of each stored key")
        counts = (
            key_first_batch.join(by_series.select(*series, "__b_last"), series)
            .where(F.col("__first").isNull() | (F.col("__first") <= F.col("__b_last")))
            .groupBy(*series)
            .agg(F.count(F.lit(1)).alias("__stored_after"))
        )
        j = j.join(counts, series, "left")
        stored_after = F.coalesce(F.col("__stored_after"), F.lit(0))
        only_insert = (~listed) & (F.col("__batches") == 1)
        count = F.when(only_insert, F.col("__first.n")).otherwise(stored_after)
        start = F.when(listed, F.least(F.col("__start"), F.col("__f_min"))).otherwise(F.col("__f_min"))
        end = F.when(listed, F.greatest(F.col("__end"), F.col("__l_max"))).otherwise(F.col("__l_max"))
        start = F.when(only_insert, F.col("__first.f")).otherwise(start)
        end = F.when(only_insert, F.col("__first.l")).otherwise(end)
    updated = j.select(
        *series,
        count.cast("bigint").alias("count"),
        start.alias("start_dt"),
        end.alias("end_dt"),
    )
    return replace_rows(overview.select(*overview_columns(kind)), updated, kind)
