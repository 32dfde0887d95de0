"""Conforming incoming rows to the stored schema.

A feed arrives in *batches* (one save call each, ``batch_id``) of *messages*
(``(batch_id, seq)``).  A batch is stored whole or not at all: one message with
a null required value or an unknown code rejects its batch, and the rejected
messages are reported with the reason instead of being stored.

Accepted messages are projected onto the stored columns in their declared
types, with ``datetime`` turned from an instant into store wall-clock time.
A redelivered message (same ``batch_id`` and ``seq``) appears once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.functions.time import to_store_time
from tickvault.schemas import SeriesKind

MESSAGE = ("batch_id", "seq")


def _flagged(df: DataFrame, column: str, codes: DataFrame, code_column: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: true when non-null ``column`` is a known code."""
    # The planner knows the size of the code list's file and broadcasts it when small.
    known = codes.select(F.col(code_column).alias(f"__{flag}_code")).where(F.col(f"__{flag}_code").isNotNull()).distinct()
    known = known.withColumn(flag, F.lit(True))
    return (
        df.join(known, F.col(column) == F.col(f"__{flag}_code"), "left")
        .drop(f"__{flag}_code")
        .withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
    )


def row_reasons(feed: DataFrame, kind: SeriesKind, venues: DataFrame, periods: DataFrame | None) -> DataFrame:
    """Every feed row with ``reason``: why it cannot be stored, or null.

    The reason is ``null_<column>`` for the first null required column in
    stored-column order, else ``unknown_exchange``, else (bars)
    ``unknown_interval``.
    """
    df = _flagged(feed, "exchange", venues, "exchange", "__exchange_ok")
    checks: list[tuple[Column, str]] = [(F.col(c).isNull(), f"null_{c}") for c in kind.required]
    checks.append((~F.col("__exchange_ok"), "unknown_exchange"))
    if "interval" in kind.series:
        if periods is None:
            raise ValueError("bar feeds need the list of known intervals")
        df = _flagged(df, "interval", periods, "interval", "__interval_ok")
        checks.append((~F.col("__interval_ok"), "unknown_interval"))
    reason = F.lit(None).cast("string")
    for cond, label in reversed(checks):
        reason = F.when(cond, F.lit(label)).otherwise(reason)
    return df.withColumn("reason", reason).drop("__exchange_ok", "__interval_ok")


def batch_verdicts(reasoned: DataFrame) -> DataFrame:
    """One row per ``batch_id``: ``accepted`` is true when no row has a reason."""
    return reasoned.groupBy("batch_id").agg(F.bool_and(F.col("reason").isNull()).alias("accepted"))


def split_feed(feed: DataFrame, kind: SeriesKind, venues: DataFrame, periods: DataFrame | None):
    """Split a raw feed into ``(accepted_rows, rejected_messages)``.

    ``accepted_rows`` keeps the raw feed columns of accepted batches;
    ``rejected_messages`` has one row per message of a rejected batch with its
    reason (``batch_rejected`` for a sound message in a rejected batch).
    The verdict table has one row per batch; the planner (with adaptive
    execution) broadcasts it when it turns out small.
    """
    checked = check_feed(feed, kind, venues, periods)
    return accepted_rows(checked), rejected_messages(checked)


def check_feed(feed: DataFrame, kind: SeriesKind, venues: DataFrame, periods: DataFrame | None) -> DataFrame:
    """The raw feed with ``reason`` (per row) and ``accepted`` (per batch)."""
    reasoned = row_reasons(feed, kind, venues, periods)
    return reasoned.join(batch_verdicts(reasoned), "batch_id")


def accepted_rows(checked: DataFrame) -> DataFrame:
    """Raw rows of accepted batches, from :func:`check_feed` output."""
    return checked.where(F.col("accepted")).drop("accepted", "reason")


def rejected_messages(checked: DataFrame) -> DataFrame:
    """One row per message of a rejected batch, with its reason
    (``batch_rejected`` for a sound message in a rejected batch)."""
    return (
        checked.where(~F.col("accepted"))
        .select(*MESSAGE, F.coalesce(F.col("reason"), F.lit("batch_rejected")).alias("reason"), "received_at")
        .dropDuplicates(list(MESSAGE))
    )


def conform_feed_rows(accepted: DataFrame, kind: SeriesKind, store_zone: str = "UTC", keep: tuple[str, ...] = ()) -> DataFrame:
    """Project accepted feed rows onto ``batch_id, seq`` and the stored
    columns, in store time, keeping redelivered messages.  Columns named in
    ``keep`` come along as they are."""
    cols = [F.col("batch_id").cast("bigint"), F.col("seq").cast("bigint")]
    for name, dtype in kind.columns:
        if name == "datetime":
            cols.append(to_store_time(F.col("datetime"), store_zone).alias("datetime"))
        else:
            cols.append(F.col(name).cast(dtype).alias(name))
    return accepted.select(*cols, *keep)


def conform_feed(accepted: DataFrame, kind: SeriesKind, store_zone: str = "UTC") -> DataFrame:
    """Project accepted feed rows onto ``batch_id, seq`` and the stored
    columns, in store time, one row per message.

    Copies of a message are equal in every column, so a plain ``distinct``
    (a hash aggregate keyed on all columns) removes redeliveries.
    """
    return conform_feed_rows(accepted, kind, store_zone).distinct()


def conform_frame(
    df: DataFrame,
    kind: SeriesKind,
    store_zone: str = "UTC",
    source_zone: str | None = None,
    enforce_required: bool = True,
) -> DataFrame:
    """Project an arbitrary frame of bars or ticks onto the stored columns.

    Absent columns take their default (``0``, ``''`` or null).  A
    ``TIMESTAMP`` datetime is an instant and is converted to store time; a
    ``TIMESTAMP_NTZ`` one is store time already, unless ``source_zone``
    names the zone its wall clock was read in.

    With ``enforce_required`` a null in a required column raises when the
    frame is computed.  Every write commits only at the end of its job, so a
    failing row leaves the store untouched, and no separate validation pass
    over the data is needed.
    """
    from tickvault.functions.time import wall_to_wall

    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for name, dtype in kind.columns:
        if name not in present:
            default = kind.defaults.get(name)
            cols.append(F.lit(default).cast(dtype).alias(name))
        elif name == "datetime":
            src = F.col("datetime")
            if present[name].typeName() == "timestamp":
                cols.append(to_store_time(src, store_zone).alias(name))
            elif source_zone:
                cols.append(wall_to_wall(src.cast("timestamp_ntz"), source_zone, store_zone).alias(name))
            else:
                cols.append(src.cast("timestamp_ntz").alias(name))
        else:
            cols.append(F.col(name).cast(dtype).alias(name))
    if enforce_required:
        cols = [_required(c, name) if name in kind.required else c for c, name in zip(cols, kind.column_names)]
    return df.select(*[c for c in MESSAGE if c in present], *cols)


def _required(column: Column, name: str) -> Column:
    return (
        F.when(column.isNull(), F.raise_error(F.lit(f"required column {name} is null")))
        .otherwise(column)
        .alias(name)
    )
