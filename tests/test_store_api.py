"""The store's public calls on rows built here: save, upsert, load, delete,
overview and feed saves, each checked against a plain Python computation of
what it should give."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType, TimestampType

from tickvault import BARS, TICKS

T0 = datetime(2024, 11, 1, 9, 30)

BAR_ROW = StructType(
    [
        StructField("symbol", StringType()),
        StructField("exchange", StringType()),
        StructField("interval", StringType()),
        StructField("datetime", TimestampNTZType()),
        StructField("close_price", DoubleType()),
        StructField("volume", DoubleType()),
    ]
)


def bars(spark, rows):
    return spark.createDataFrame(rows, BAR_ROW)


def minute_bars(symbol, exchange, n, price=10.0, start=T0):
    return [(symbol, exchange, "1m", start + timedelta(minutes=i), price + i, float(i)) for i in range(n)]


def test_save_then_load_is_inclusive_and_ordered(spark, store):
    rows = minute_bars("AAA", "ALPX", 30) + minute_bars("BBB", "ALPX", 5)
    random.Random(7).shuffle(rows)
    store.bars.save(bars(spark, rows))

    got = store.load_bar_data("AAA", "ALPX", "1m", T0 + timedelta(minutes=5), T0 + timedelta(minutes=9)).collect()
    assert [r.datetime for r in got] == [T0 + timedelta(minutes=m) for m in range(5, 10)]
    assert all(r.gateway_name == "DB" and r.symbol == "AAA" for r in got)
    assert store.bars.count_rows() == 35
    assert store.bars.count_rows(symbol="BBB", exchange="ALPX", interval="1m") == 5


def test_codes_are_exact_text(spark, store):
    store.bars.save(bars(spark, minute_bars("000001", "ALPX", 3) + minute_bars("000001 ", "ALPX", 2)))
    assert store.bars.count_rows(symbol="000001", exchange="ALPX", interval="1m") == 3
    assert store.load_bar_data("1", "ALPX", "1m", T0, T0 + timedelta(days=1)).count() == 0


def test_upsert_replaces_values_and_keeps_one_row_per_key(spark, store):
    store.bars.save(bars(spark, minute_bars("AAA", "ALPX", 10, price=10.0)))
    store.bars.save(bars(spark, minute_bars("AAA", "ALPX", 15, price=20.0, start=T0 + timedelta(minutes=5))))

    rows = {r.datetime: r.close_price for r in store.bars.rows().collect()}
    expected = {T0 + timedelta(minutes=i): 10.0 + i for i in range(5)}
    expected.update({T0 + timedelta(minutes=5 + i): 20.0 + i for i in range(15)})
    assert rows == expected

    overview = store.get_bar_overview().collect()
    assert [(r.symbol, r["count"], r.start, r.end) for r in overview] == [
        ("AAA", 20, T0, T0 + timedelta(minutes=19))
    ]


def test_later_row_wins_within_one_save(spark, store):
    frame = bars(spark, [("AAA", "ALPX", "1m", T0, 1.0, 1.0), ("AAA", "ALPX", "1m", T0, 2.0, 2.0)])
    store.bars.save(frame.withColumn("n", F.col("volume")), order_column="n")
    assert [r.close_price for r in store.bars.rows().collect()] == [2.0]


def test_null_required_column_fails_without_writing(spark, store):
    store.bars.save(bars(spark, minute_bars("AAA", "ALPX", 3)))
    with pytest.raises(Exception, match="required column"):
        store.bars.save(bars(spark, [("AAA", None, "1m", T0, 1.0, 1.0)]))
    assert store.bars.count_rows() == 3


def test_delete_removes_only_that_series(spark, store):
    store.bars.save(bars(spark, minute_bars("AAA", "ALPX", 8) + minute_bars("AAA", "BRVX", 4)))
    assert store.delete_bar_data("AAA", "ALPX", "1m") == 8
    assert store.delete_bar_data("AAA", "ALPX", "1m") == 0
    assert store.bars.count_rows() == 4
    assert [(r.exchange, r["count"]) for r in store.get_bar_overview().collect()] == [("BRVX", 4)]


def test_rebuild_overview_matches_the_data(spark, store):
    rows = minute_bars("AAA", "ALPX", 12) + minute_bars("CCC", "HRZX", 3, start=T0 + timedelta(days=40))
    store.bars.save(bars(spark, rows))
    rebuilt = {(r.symbol, r.exchange): (r["count"], r.start_dt, r.end_dt) for r in store.bars.rebuild_overview().collect()}
    assert rebuilt == {
        ("AAA", "ALPX"): (12, T0, T0 + timedelta(minutes=11)),
        ("CCC", "HRZX"): (3, T0 + timedelta(days=40), T0 + timedelta(days=40, minutes=2)),
    }


def test_ticks_round_trip_with_nullable_book_levels(spark, store):
    schema = StructType(
        [
            StructField("symbol", StringType()),
            StructField("exchange", StringType()),
            StructField("datetime", TimestampNTZType()),
            StructField("name", StringType()),
            StructField("last_price", DoubleType()),
            StructField("bid_price_2", DoubleType()),
        ]
    )
    # Instrument names made up for the test: empty, non-ASCII and very long.
    names = ["", "平安银行", "x" * 400]
    rows = [("000001", "ALPX", T0 + timedelta(seconds=i), names[i % 3], 1.0 + i, None) for i in range(9)]
    store.ticks.save(spark.createDataFrame(rows, schema))
    got = store.load_tick_data("000001", "ALPX", T0, T0 + timedelta(hours=1)).collect()
    assert [r.name for r in got] == [names[i % 3] for i in range(9)]
    assert all(r.bid_price_2 is None for r in got)
    assert got[0].limit_up == 0.0


FEED_SCHEMA = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("seq", LongType()),
        StructField("received_at", TimestampType()),
        StructField("symbol", StringType()),
        StructField("exchange", StringType()),
        StructField("datetime", TimestampType()),
        StructField("interval", StringType()),
        StructField("close_price", DoubleType()),
    ]
)


def _feed(spark, rows):
    recv = datetime(2024, 11, 2, tzinfo=timezone.utc)
    full = [(b, s, recv, sym, ex, dt, iv, px) for b, s, sym, ex, dt, iv, px in rows]
    df = spark.createDataFrame(full, FEED_SCHEMA)
    for name, dtype in BARS.columns:
        if name not in df.columns:
            df = df.withColumn(name, F.lit(0.0).cast(dtype))
    return df


def _venues(spark):
    return spark.createDataFrame([Row(exchange="ALPX", venue_name="Alpha", zone="Asia/Shanghai")])


def _periods(spark):
    return spark.createDataFrame([Row(interval="1m", seconds=60, label="minute")])


def test_feed_rejects_bad_batches_whole_and_latest_message_wins(spark, store):
    t = datetime(2024, 11, 1, 1, 30, tzinfo=timezone.utc)
    feed = _feed(
        spark,
        [
            (1, 1, "AAA", "ALPX", t, "1m", 1.0),
            (1, 1, "AAA", "ALPX", t, "1m", 1.0),  # redelivered copy
            (1, 2, "AAA", "ALPX", t + timedelta(minutes=1), "1m", 2.0),
            (2, 1, "AAA", "ALPX", t, "1m", 3.0),  # later batch corrects the first bar
            (2, 2, "AAA", "ALPX", t, "1m", 4.0),  # and again, later in the batch
            (3, 1, "AAA", "ZZZX", t, "1m", 9.0),  # unknown venue: batch 3 rejected
            (3, 2, "AAA", "ALPX", t + timedelta(minutes=5), "1m", 9.0),
            (4, 1, "AAA", "ALPX", t, "5m", 9.0),  # unknown interval: batch 4 rejected
        ],
    )
    result = store.bars.save_feed(feed, _venues(spark), _periods(spark))
    assert result.rejected_messages == 3
    stored = sorted((r.datetime, r.close_price) for r in store.bars.rows().collect())
    wall = datetime(2024, 11, 1, 1, 30)
    assert stored == [(wall, 4.0), (wall + timedelta(minutes=1), 2.0)]
    assert store.bars.quarantine.read().count() == 3
    assert [r["count"] for r in store.get_bar_overview().collect()] == [2]


def test_feed_replay_is_a_no_op(spark, store):
    t = datetime(2024, 11, 1, 1, 30, tzinfo=timezone.utc)
    first = _feed(spark, [(5, 1, "AAA", "ALPX", t, "1m", 5.0)])
    stale = _feed(spark, [(4, 1, "AAA", "ALPX", t, "1m", 4.0)])
    store.bars.save_feed(first, _venues(spark), _periods(spark))
    store.bars.save_feed(first, _venues(spark), _periods(spark))
    store.bars.save_feed(stale, _venues(spark), _periods(spark))
    assert [r.close_price for r in store.bars.rows().collect()] == [5.0]
    assert [r["count"] for r in store.get_bar_overview().collect()] == [1]


def test_load_many_matches_per_request_loads(spark, store):
    rows = minute_bars("AAA", "ALPX", 50) + minute_bars("BBB", "ALPX", 50)
    store.bars.save(bars(spark, rows))
    rng = random.Random(3)
    requests = []
    for rid in range(12):
        a, b = sorted(rng.randrange(-5, 60) for _ in range(2))
        requests.append(
            (rid, rng.choice(["AAA", "BBB", "CCC"]), "ALPX", "1m", T0 + timedelta(minutes=a), T0 + timedelta(minutes=b))
        )
    req_schema = "request_id bigint, symbol string, exchange string, interval string, start_dt timestamp_ntz, end_dt timestamp_ntz"
    answered = store.bars.load_many(spark.createDataFrame(requests, req_schema))
    got = sorted((r.request_id, r.symbol, r.datetime) for r in answered.collect())
    want = sorted(
        (rid, sym, dt)
        for rid, sym, ex, iv, lo, hi in requests
        for s, e, i, dt, _, _ in rows
        if s == sym and lo <= dt <= hi
    )
    assert got == want


def test_store_reopens_with_its_layout(spark, store):
    from tickvault import Layout, MarketStore

    store.bars.save(bars(spark, minute_bars("AAA", "ALPX", 4)))
    again = MarketStore.create(spark, store.root)
    assert again.layout == store.layout
    assert again.bars.count_rows() == 4
    other = Layout(buckets=store.layout.buckets + 1)
    with pytest.raises(ValueError):
        MarketStore.create(spark, store.root, layout=other)


def test_tick_kind_has_no_interval():
    assert "interval" not in TICKS.key
    assert BARS.key == ("symbol", "exchange", "interval", "datetime")
