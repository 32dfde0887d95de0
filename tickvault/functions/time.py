"""Time conversions between feed instants, store wall-clock time and epochs.

The store keeps every time as ``TIMESTAMP_NTZ``: the wall-clock reading in one
store zone.  Feeds deliver instants (``TIMESTAMP``).  All conversions below are
built from zone-explicit expressions, so their results never depend on the
session time zone.
"""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_NAIVE = re.compile(r"[+-]?\d+(-\d+){0,2}([ T]\d+(:\d+){0,2}(\.\d+)?)?")
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def instant_to_utc_wall(ts: Column | str) -> Column:
    """The UTC wall-clock reading of an instant, as ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), F.expr(_EPOCH_NTZ))


def to_store_time(ts: Column | str, store_zone: str = "UTC") -> Column:
    """Turn a feed instant into wall-clock time in ``store_zone``.

    Two instants an hour apart inside a fall-back hour map to the same wall
    clock reading, as any wall-clock keyed store would see them.
    """
    utc = instant_to_utc_wall(ts)
    if store_zone == "UTC":
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(store_zone), utc)


def wall_to_wall(ts: Column | str, from_zone: str, to_zone: str) -> Column:
    """Re-read a wall-clock time of ``from_zone`` in ``to_zone``."""
    if from_zone == to_zone:
        return _col(ts)
    return F.convert_timezone(F.lit(from_zone), F.lit(to_zone), _col(ts))


def from_store_time(ts: Column | str, store_zone: str = "UTC") -> Column:
    """The instant at which ``store_zone`` clocks showed ``ts``, as epoch
    microseconds.

    A reading that occurs twice (fall-back hour) takes the earlier instant,
    and one that never occurs (spring-forward gap) is moved forward.
    """
    utc = wall_to_wall(ts, store_zone, "UTC")
    parts = [F.date_part(F.lit(p), utc) for p in ("YEAR", "MONTH", "DAY", "HOUR", "MINUTE", "SECOND")]
    return F.unix_micros(F.make_timestamp(*parts, F.lit("UTC")))


def ntz_literal(value: datetime | str) -> Column:
    """A ``TIMESTAMP_NTZ`` literal that ignores the session zone."""
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            raise ValueError("use bound_to_store_time for zone-aware values")
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def bound_to_store_time(value: datetime | str, store_zone: str = "UTC") -> Column:
    """A range bound in store time.

    A naive bound is taken as store time unchanged.  A zone-aware bound (a
    ``datetime`` with ``tzinfo`` or text with anything behind the time: an offset or
    a zone name, such as ``2024-11-04 09:00:00+08:00`` or ``2024-11-04 09:00:00
    Japan``) is an instant and is converted.  Text that names no known zone fails.
    """
    if isinstance(value, datetime):
        if value.tzinfo is None:
            return ntz_literal(value)
        value = value.isoformat(sep=" ")
    if _NAIVE.fullmatch(value.strip()):
        return ntz_literal(value)
    instant = F.lit(value).try_cast("timestamp")
    unknown = F.raise_error(F.lit(f"no time in a known zone: {value}")).cast("timestamp")
    return to_store_time(F.coalesce(instant, unknown), store_zone)
