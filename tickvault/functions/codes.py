"""Checks of exchange and interval codes against the known code lists.

Codes are opaque text: matching is exact, so case and surrounding spaces
count and ``'000001'`` stays text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unknown_code_rows(df: DataFrame, column: str, known: DataFrame, known_column: str) -> DataFrame:
    """Rows of ``df`` whose non-null ``column`` is not in ``known``.

    ``known`` is a code list; it is broadcast when its size check passes.
    """
    from tickvault.operators.sizing import checked_broadcast

    codes = known.select(F.col(known_column).alias("__code")).where(F.col("__code").isNotNull())
    codes = checked_broadcast(codes.distinct())
    return df.where(F.col(column).isNotNull()).join(
        codes, F.col(column) == F.col("__code"), "left_anti"
    )
