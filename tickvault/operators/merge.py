"""The key-level logic of an upsert.

An upsert of conformed rows into stored rows has two halves:

* the batch side, :func:`latest_per_key`: per key the message with the
  greatest ``(batch_id, seq)`` wins, as if the batches were applied one after
  the other in ``batch_id`` order and each batch in ``seq`` order;
* the stored side, :func:`met_keys`: which winning keys are stored already, and
  whether the stored row is older or was written by the same or a later message.

The winner replaces a stored row whole: a null in the winner replaces a value,
columns are never merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.operators.sizing import checked_broadcast
from tickvault.schemas import BUCKET, BY_HAND, PERIOD, VERSION_COLUMNS, SeriesKind


def latest_per_key(conformed: DataFrame, kind: SeriesKind, with_versions: bool = False, with_first_batch: bool = False) -> DataFrame:
    """One row per key: the message with the greatest ``(batch_id, seq)``.

    ``conformed`` may hold redelivered copies of a message; they are equal,
    so any copy is the winner.  Rows that tie on ``(batch_id, seq)`` without
    being copies are decided by their values, so a retry picks the same row.
    With ``with_versions`` a column ``versions`` counts the distinct messages
    that carried the key; with ``with_first_batch`` a column ``first_batch``
    names the earliest batch that did.

    All are grouped aggregates (the greatest struct led by ``batch_id,
    seq``; a distinct count of that pair; a minimum), which combine map-side:
    every map task reduces its rows to one per key before the shuffle, so a key
    sent a great many times never lands whole in one task.
    """
    key = list(kind.key)
    rest = [c for c in conformed.columns if c not in key and c not in ("batch_id", "seq")]
    aggs = [F.max(F.struct("batch_id", "seq", *rest)).alias("__winner")]
    if with_versions:
        aggs.append(F.count_distinct(F.struct("batch_id", "seq")).cast("bigint").alias("versions"))
    if with_first_batch:
        aggs.append(F.min("batch_id").alias("first_batch"))
    out = conformed.groupBy(*key).agg(*aggs)
    names = [F.col(c) if c in key else F.col(f"__winner.{c}").alias(c) for c in conformed.columns]
    return out.select(*names, *(["versions"] if with_versions else []), *(["first_batch"] if with_first_batch else []))


def met_keys(incoming: DataFrame, stored: DataFrame, kind: SeriesKind, incoming_rows: int | None = None, with_rows: bool = False) -> DataFrame:
    """The keys of ``incoming`` (winners, one per key) that are stored already, with
    the feed position of the stored row, the partition columns and ``status``:

    * ``replaced``: the stored row is older, or the incoming one has no position;
    * ``repeated``: the stored row came from this very message, so it stays;
    * ``outdated``: the stored row came from a later message, so it stays.

    Keys that are not stored are *inserted* and have no row here.  ``stored`` holds the
    partitions that ``incoming`` touches.  The incoming keys are broadcast when their
    size check passes, so the stored side is only scanned, never shuffled; beyond
    the check both sides are shuffled on the key.  With ``with_rows`` the other columns of
    the stored rows come along, so that nobody has to look them up again.
    """
    key = list(kind.key)
    probe = checked_broadcast(incoming.select(*key, "batch_id", "seq"), incoming_rows)
    held, own = F.struct(*VERSION_COLUMNS), F.struct(*[F.col(c).alias(v) for c, v in zip(("batch_id", "seq"), VERSION_COLUMNS)])
    positioned = F.col(VERSION_COLUMNS[0]).isNotNull() & F.col("batch_id").isNotNull()
    status = F.when(positioned & (held == own), "repeated").when(positioned & (held > own), "outdated").otherwise("replaced")
    columns = [*key, *VERSION_COLUMNS, BUCKET, PERIOD, *([BY_HAND, *kind.value_columns] if with_rows else [])]
    return stored.select(*columns).join(probe, key).select(*columns, status.alias("status"))


def earlier_batches(conformed: DataFrame, winners: DataFrame, kind: SeriesKind) -> DataFrame:
    """Per key and batch the last message of ``conformed`` that lost to a later batch of
    the same save, for keys that several batches carry.  ``winners`` come from
    :func:`latest_per_key` with ``first_batch``."""
    key = list(kind.key)
    contested = winners.where("first_batch < batch_id").select(*key, F.col("batch_id").alias("winner"), BUCKET, PERIOD)
    lost = conformed.join(contested, key).where("batch_id < winner")
    last = lost.groupBy(*key, "batch_id", BUCKET, PERIOD).agg(F.max(F.struct("seq", *kind.value_columns)).alias("last"))
    return last.select(*key, "batch_id", BUCKET, PERIOD, "last.*")


def value_changes(old: DataFrame, new: DataFrame, kind: SeriesKind) -> DataFrame:
    """Per key present in both ``old`` and ``new``, the value columns whose
    values differ, compared exactly and null-safely.

    Returns the key columns plus ``changed``: the names of the differing
    columns in stored-column order.  Keys with no difference are dropped.
    """
    key = list(kind.key)
    values = kind.value_columns
    o = old.select(*key, *[F.col(c).alias(f"__old_{c}") for c in values])
    n = new.select(*key, *[F.col(c).alias(f"__new_{c}") for c in values])
    flags = [
        F.when(~F.col(f"__old_{c}").eqNullSafe(F.col(f"__new_{c}")), F.lit(c)) for c in values
    ]
    return (
        o.join(n, key)
        .select(*key, F.array_compact(F.array(*flags)).alias("changed"), *[f"__old_{c}" for c in values], *[f"__new_{c}" for c in values])
        .where(F.size("changed") > 0)
    )


def value_change_rows(old: DataFrame, new: DataFrame, kind: SeriesKind) -> DataFrame:
    """One row per key and differing value column, with the old and new
    value (value columns must all be doubles)."""
    key = list(kind.key)
    changes = value_changes(old, new, kind)
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"__old_{c}").alias("old_value"),
                F.col(f"__new_{c}").alias("new_value"),
            )
            for c in kind.value_columns
        ]
    )
    return (
        changes.select(*key, F.explode(pairs).alias("__p"), "changed")
        .where(F.array_contains("changed", F.col("__p.column_name")))
        .select(*key, "__p.column_name", "__p.old_value", "__p.new_value")
    )


def keys_present(keys: DataFrame, stored: DataFrame, key: list[str], rows: int | None = None) -> DataFrame:
    """``keys`` with boolean ``in_store``: whether ``stored`` has the key.

    ``keys`` must be unique on ``key``.  The key side is broadcast behind a
    size check and the stored side only scanned.
    """
    probe = checked_broadcast(keys.select(*key).distinct(), rows)
    hits = stored.select(*key).join(probe, key).distinct().withColumn("in_store", F.lit(True))
    return keys.join(hits, key, "left").withColumn("in_store", F.coalesce(F.col("in_store"), F.lit(False)))


def batch_report(feed: DataFrame, verdicts: DataFrame, conformed: DataFrame, stored: DataFrame, kind: SeriesKind) -> DataFrame:
    """Per feed batch: whether it was accepted, its messages, series and
    latest arrival, and how many distinct keys it inserted and replaced.

    Batches apply in ``batch_id`` order, so a key is inserted by the first
    accepted batch that carries it when the store lacks it, and replaced by
    every other batch that carries it.
    """
    key = list(kind.key)
    series_ok = F.lit(True)
    for c in kind.series:
        series_ok = series_ok & F.col(c).isNotNull()
    series_id = F.when(series_ok, F.struct(*[F.col(c) for c in kind.series]))
    per_batch = feed.groupBy("batch_id").agg(
        F.count_distinct("seq").alias("messages"),
        F.count_distinct(series_id).alias("series"),
        F.max("received_at").alias("received_at"),
    )
    batch_keys = conformed.select("batch_id", *key).distinct()
    first_seen = batch_keys.groupBy(*key).agg(F.min("batch_id").alias("__first"))
    first_seen = keys_present(first_seen, stored, key)
    counted = (
        batch_keys.join(first_seen, key)
        .groupBy("batch_id")
        .agg(
            F.sum(((F.col("batch_id") == F.col("__first")) & ~F.col("in_store")).cast("long")).alias("inserted"),
            F.count(F.lit(1)).alias("__keys"),
        )
    )
    return (
        per_batch.join(verdicts, "batch_id", "left")
        .join(counted, "batch_id", "left")
        .select(
            "batch_id",
            F.coalesce(F.col("accepted"), F.lit(False)).alias("accepted"),
            "messages",
            "series",
            "received_at",
            F.coalesce(F.col("inserted"), F.lit(0)).cast("bigint").alias("inserted"),
            F.coalesce(F.col("__keys") - F.col("inserted"), F.lit(0)).cast("bigint").alias("replaced"),
        )
    )
