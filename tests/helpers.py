"""Comparison helpers for tests: Spark results against DuckDB reference SQL,
compared as multisets of rows."""

from __future__ import annotations

import glob
import math
import os
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType


def duckdb_over(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x) for x in v)
    if hasattr(v, "tolist"):
        return _cell(v.tolist())
    return v


def spark_rows(df: DataFrame, columns: list[str]) -> list[tuple]:
    """Rows of ``df``; instants become epoch microseconds so no zone applies."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return sorted((tuple(_cell(r[c]) for c in columns) for r in df.select(*cols).collect()), key=repr)


def sql_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    types = dict(zip(rel.columns, [str(t) for t in rel.types]))
    select = ", ".join(
        f'epoch_us("{c}") AS "{c}"' if types[c].startswith("TIMESTAMP WITH TIME ZONE") else f'"{c}"' for c in columns
    )
    rows = con.sql(f"SELECT {select} FROM ({sql}) q").fetchall()
    return sorted((tuple(_cell(v) for v in r) for r in rows), key=repr)


def assert_same_rows(df: DataFrame, con, sql: str) -> int:
    columns = df.columns
    got = spark_rows(df, columns)
    want = sql_rows(con, sql, columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    assert got == want
    return len(got)
