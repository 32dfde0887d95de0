"""Range loads: one series over an inclusive time range, or many at once.

A single load filters on the series columns and the time range and adds a
partition predicate built from literals, so the scan lists only the partition
folders the range can touch and Parquet statistics skip the rest.

Many loads (a table of requests) are one equi-join instead of many scans.
Each request is expanded to the partitions its range touches, and the join
runs on ``(bucket, period, series)`` equality with the time range as a
residual condition.  That keeps the per-row work to the few requests covering
that partition, and when the request side is broadcast it also drives dynamic
partition pruning of the data scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.operators.sizing import checked_broadcast
from tickvault.schemas import BUCKET, PERIOD, SeriesKind
from tickvault.sources.layout import Layout


def series_predicate(kind: SeriesKind, values: dict[str, str]) -> Column:
    pred = F.lit(True)
    for c in kind.series:
        pred = pred & (F.col(c) == F.lit(values[c]))
    return pred


def load_range(data: DataFrame, kind: SeriesKind, layout: Layout, values: dict[str, str], start: Column, end: Column) -> DataFrame:
    """Stored rows of one series with ``start <= datetime <= end``, in
    ascending time, stored columns only.

    ``data`` is the partitioned table as read; ``start`` and ``end`` are
    store-time ``TIMESTAMP_NTZ`` literals.
    """
    pred = (
        layout.range_partitions(kind, values["symbol"], values["exchange"], start, end)
        & series_predicate(kind, values)
        & (F.col("datetime") >= start)
        & (F.col("datetime") <= end)
    )
    return data.where(pred).select(*kind.column_names).orderBy("datetime")


def expand_requests(data: DataFrame, requests: DataFrame, kind: SeriesKind, layout: Layout) -> DataFrame:
    """One row per request and partition its range touches.

    Requests with ``start_dt > end_dt`` touch none and drop out.  An open-ended
    range is first cut to the periods that ``data`` has.
    """
    stored = tuple(F.lit(d).cast("date") for d in data.agg(F.min(PERIOD), F.max(PERIOD)).first())
    return requests.where(F.col("start_dt") <= F.col("end_dt")).select(
        "request_id",
        *kind.series,
        "start_dt",
        "end_dt",
        layout.bucket_of(F.col("symbol"), F.col("exchange")).alias(BUCKET),
        F.explode(layout.series_periods(kind, F.col("start_dt"), F.col("end_dt"), stored)).alias(PERIOD),
    )


def join_requests(data: DataFrame, requests: DataFrame, kind: SeriesKind, layout: Layout, columns: list[str] | None = None) -> DataFrame:
    """Pairs of request and stored row in the request's series and range.

    Returns ``request_id`` plus ``columns`` (default: all stored columns).
    """
    columns = columns if columns is not None else kind.column_names
    expanded = expand_requests(data, requests, kind, layout)
    req_cols = ["request_id", *kind.series, BUCKET, PERIOD, "start_dt", "end_dt"]
    req = checked_broadcast(
        expanded.select(
            *[F.col(c).alias(f"__r_{c}") if c not in ("request_id",) else F.col(c) for c in req_cols]
        )
    )
    cond = (F.col(BUCKET) == F.col(f"__r_{BUCKET}")) & (F.col(PERIOD) == F.col(f"__r_{PERIOD}"))
    for c in kind.series:
        cond = cond & (F.col(c) == F.col(f"__r_{c}"))
    cond = cond & (F.col("datetime") >= F.col("__r_start_dt")) & (F.col("datetime") <= F.col("__r_end_dt"))
    needed = sorted(set(columns) | set(kind.series) | {"datetime", BUCKET, PERIOD})
    return data.select(*needed).join(req, cond).select("request_id", *columns)


def load_many(data: DataFrame, requests: DataFrame, kind: SeriesKind, layout: Layout) -> DataFrame:
    """Answer every request in one pass: rows of one request together, in
    ascending time.

    The global sort range-partitions on ``(request_id, datetime)``, so a
    request spanning a hot series is split over several tasks instead of
    landing whole in one.
    """
    return join_requests(data, requests, kind, layout).orderBy("request_id", "datetime")


def request_counts(data: DataFrame, requests: DataFrame, kind: SeriesKind, layout: Layout) -> DataFrame:
    """Per request of this kind, the number of stored rows it would return.

    Counts are combined per task before the shuffle, so only one partial
    count per request and task moves.
    """
    pairs = join_requests(data, requests, kind, layout, columns=["datetime"])
    return pairs.groupBy("request_id").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
