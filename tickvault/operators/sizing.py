"""Size checks in front of broadcast joins.

A side is broadcast only when its row count, times an upper bound on its row
width, fits under the session's broadcast threshold; otherwise the join is
left to the planner, which shuffles both sides.  The count is one small job
over data that is already narrow (keys, code lists, requests).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Spark's own limit when the session sets none: 10 MiB.
_DEFAULT_THRESHOLD = 10 * 1024 * 1024


def broadcast_threshold(df: DataFrame) -> int:
    """The session's broadcast limit in bytes, from any size that Spark reads (``256k``, ``10MB``)."""
    raw = str(df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", str(_DEFAULT_THRESHOLD))).strip().lower()
    number = raw.removesuffix("b")
    unit = "kmgtp".find(number[-1:]) + 1 if number else 0
    value = int(float(number[:-1] if unit else number) * 1024**unit)
    return max(value, -1)  # a negative limit turns broadcasts off


def row_width(df: DataFrame) -> int:
    """A generous per-row byte estimate from the schema."""
    width = 16
    for f in df.schema.fields:
        width += 8
        if f.dataType.typeName() in ("string", "array", "map", "struct", "binary"):
            width += 56
    return width


def fits_broadcast(df: DataFrame, rows: int | None = None) -> bool:
    """True when ``df`` is small enough to broadcast; ``rows`` may be passed
    when it is already known."""
    if rows is None:
        rows = df.count()
    return rows * row_width(df) <= broadcast_threshold(df)


def checked_broadcast(df: DataFrame, rows: int | None = None) -> DataFrame:
    """``broadcast(df)`` when its size is proven small, else ``df`` as is."""
    return F.broadcast(df) if fits_broadcast(df, rows) else df


def input_bytes(df: DataFrame) -> int:
    """File sizes of all tables that ``df`` reads; 0 for rows from memory.

    Used only to choose task and file counts; a broadcast is never decided
    on it.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(str(leaves.apply(k).stats().sizeInBytes())) for k in range(leaves.size())]
    return sum(size for size in sizes if size < 1 << 60)  # the planner's mark for an unknown size is larger
