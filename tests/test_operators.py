"""Operators on rows built here, each checked against a brute-force Python
version or an exact round trip."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import functions as F

from tickvault import BARS, TICKS, Layout
from tickvault.functions.time import bound_to_store_time, from_store_time, to_store_time, wall_to_wall
from tickvault.operators import merge, sizing

NY = ZoneInfo("America/New_York")


def test_store_time_round_trip_across_fall_back(spark):
    # Every quarter hour across the 2024-11-03 fall-back night, as instants.
    start = datetime(2024, 11, 3, 3, 0, tzinfo=timezone.utc)
    instants = [start + timedelta(minutes=15 * i) for i in range(32)]
    df = spark.createDataFrame([(t,) for t in instants], "t timestamp")
    out = df.select(
        "t",
        to_store_time("t", "America/New_York").alias("wall"),
        from_store_time(to_store_time("t", "America/New_York"), "America/New_York").alias("back"),
        to_store_time("t").alias("utc_wall"),
    ).collect()
    for row in out:
        t = row.t.astimezone(timezone.utc)
        expected_wall = t.astimezone(NY).replace(tzinfo=None)
        assert row.wall == expected_wall
        assert row.utc_wall == t.replace(tzinfo=None)
        # A repeated wall reading maps back to its earlier instant.
        earliest = min(u for u in instants if u.astimezone(NY).replace(tzinfo=None) == expected_wall)
        assert row.back == int(earliest.timestamp() * 1_000_000)
    walls = [r.wall for r in out]
    assert len(set(walls)) == len(walls) - 4


def test_wall_to_wall_and_bounds(spark):
    df = spark.createDataFrame([(datetime(2024, 11, 4, 9, 0),)], "w timestamp_ntz")
    row = df.select(
        wall_to_wall("w", "Asia/Shanghai", "UTC").alias("utc"),
        bound_to_store_time("2024-11-04 09:00:00+08:00").alias("aware"),
        bound_to_store_time("2024-11-04 09:00:00").alias("naive"),
        bound_to_store_time(datetime(2024, 11, 4, 9, tzinfo=timezone.utc), "Asia/Shanghai").alias("shanghai"),
    ).first()
    assert row.utc == datetime(2024, 11, 4, 1, 0)
    assert row.aware == datetime(2024, 11, 4, 1, 0)
    assert row.naive == datetime(2024, 11, 4, 9, 0)
    assert row.shanghai == datetime(2024, 11, 4, 17, 0)


def _messages(seed: int, n: int):
    rng = random.Random(seed)
    t0 = datetime(2024, 11, 1)
    rows = []
    for _ in range(n):
        b, s = rng.randrange(1, 6), rng.randrange(1, 5)
        sym = rng.choice(["A", "B", "A "])
        dt = t0 + timedelta(minutes=rng.randrange(4))
        # Copies of one message carry equal values, as redeliveries do.
        price = float(hash((b, s, sym, dt)) % 1000)
        rows.append((b, s, sym, "ALPX", dt, "1m", price))
    rows += rng.sample(rows, n // 5)
    return rows


def _conformed(spark, rows):
    df = spark.createDataFrame(
        rows, "batch_id bigint, seq bigint, symbol string, exchange string, datetime timestamp_ntz, interval string, close_price double"
    )
    for name, dtype in BARS.columns:
        if name not in df.columns:
            df = df.withColumn(name, F.lit(0.0).cast(dtype))
    return df


def test_latest_per_key_matches_brute_force(spark):
    rows = _messages(11, 120)
    got = {
        (r.symbol, r.datetime): (r.batch_id, r.seq, r.close_price, r.versions)
        for r in merge.latest_per_key(_conformed(spark, rows), BARS, with_versions=True).collect()
    }
    want = {}
    for b, s, sym, ex, dt, iv, px in rows:
        key = (sym, dt)
        msgs = {(bb, ss) for bb, ss, sy, _, d, _, _ in rows if (sy, d) == key}
        best = max(msgs)
        winner = next(p for bb, ss, sy, _, d, _, p in rows if (sy, d) == key and (bb, ss) == best)
        want[key] = (*best, winner, len(msgs))
    assert got == want


def test_value_changes_are_null_safe(spark):
    schema = "symbol string, exchange string, datetime timestamp_ntz, last_price double, bid_price_2 double"
    t = datetime(2024, 11, 1)
    old = spark.createDataFrame([("A", "X", t, 1.0, None), ("B", "X", t, 1.0, 2.0), ("C", "X", t, 1.0, None)], schema)
    new = spark.createDataFrame([("A", "X", t, 1.0, None), ("B", "X", t, 1.5, None), ("D", "X", t, 1.0, None)], schema)
    for name, dtype in TICKS.columns:
        if name not in old.columns:
            fill = F.lit(0.0 if dtype.typeName() == "double" else None).cast(dtype)
            old = old.withColumn(name, fill)
            new = new.withColumn(name, fill)
    got = {r.symbol: r.changed for r in merge.value_changes(old, new, TICKS).collect()}
    assert got == {"B": ["last_price", "bid_price_2"]}


def test_checked_broadcast_only_under_threshold(spark):
    small = spark.range(10).withColumn("code", F.lit("x"))
    assert sizing.fits_broadcast(small)
    assert not sizing.fits_broadcast(small, rows=10**9)
    plan = small.join(sizing.checked_broadcast(small.select("id")), "id")._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" in plan.lower()


def test_broadcast_threshold_reads_every_unit(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    sizes = {"256k": 256 << 10, "256kb": 256 << 10, "10m": 10 << 20, "1G": 1 << 30, "2tb": 2 << 40, "77b": 77, "77": 77, "-1": -1}
    try:
        for size, expected in sizes.items():
            spark.conf.set(name, size)
            assert sizing.broadcast_threshold(spark.range(1)) == expected
    finally:
        spark.conf.set(name, before)


def test_layout_partitions_follow_the_key(spark):
    layout = Layout(buckets=8)
    df = spark.createDataFrame(
        [("A", "X", "1m", datetime(2024, 11, 3, 23, 59)), ("A", "X", "d", datetime(2024, 12, 1)), ("B", "Y", "1m", datetime(2024, 10, 31))],
        "symbol string, exchange string, interval string, datetime timestamp_ntz",
    )
    rows = layout.with_partition_columns(BARS, df).collect()
    assert [str(r.period) for r in rows] == ["2024-11-01", "2024-12-01", "2024-10-01"]
    assert rows[0].bucket == rows[1].bucket
    assert all(0 <= r.bucket < 8 for r in rows)
    assert Layout.sized_for(1).buckets == 1
    assert Layout.sized_for(100 << 40).buckets == 2048
