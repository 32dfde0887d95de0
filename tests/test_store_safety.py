"""Imports into filled stores, write order, feed positions, cut-off overview writes,
and times that do not depend on the session."""

from datetime import datetime, timezone

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tickvault import MarketStore
from tickvault.functions.time import bound_to_store_time, from_store_time
from tickvault.operators import ranges
from tickvault.operators.sizing import fits_broadcast
from tickvault.plans.maintenance import migrate_store_zone
from tickvault.plans.saves import minute_bars
from tickvault.schemas import BARS, TICKS
from tickvault.sources.layout import Layout
from tickvault.sources.workspace import new_run_folder


def bars(spark, *rows):
    return spark.createDataFrame(rows, "symbol string, close_price double, at double").select(
        "*",
        F.lit("ALPX").alias("exchange"),
        F.lit("1h").alias("interval"),
        F.lit("2024-11-04 09:00:00").cast("timestamp_ntz").alias("datetime"),
    )


def stored(store):
    return sorted((r.symbol, r.close_price) for r in store.bars.rows().collect())


def test_import_keeps_stored_rows(spark, store):
    store.bars.save(bars(spark, ("AAA", 1.0, 0.0)))
    store.bars.import_rows(bars(spark, ("BBB", 2.0, 0.0), ("BBB", 2.0, 0.0)))
    assert stored(store) == [("AAA", 1.0), ("BBB", 2.0)]
    assert {r.symbol: r["count"] for r in store.get_bar_overview().collect()} == {"AAA": 1, "BBB": 1}


def test_import_from_memory_and_from_a_join(spark, store):
    both = bars(spark, ("AAA", 1.0, 0.0), ("AAA", 1.0, 0.0), ("CCC", 3.0, 0.0))
    store.bars.import_rows(both.join(both.select("symbol").distinct(), "symbol"))
    assert stored(store) == [("AAA", 1.0), ("CCC", 3.0)]


def test_fractions_and_times_order_a_save(spark, store):
    rows = bars(spark, ("AAA", 17.0, 1.7), ("AAA", 12.0, 1.2), ("BBB", 5.0, None), ("BBB", 6.0, 0.1))
    store.bars.save(rows, order_column="at")
    assert stored(store) == [("AAA", 17.0), ("BBB", 6.0)]
    store.bars.save(rows.withColumn("t", F.timestamp_micros((-10 * F.col("at")).cast("long"))), order_column="t")
    assert stored(store) == [("AAA", 12.0), ("BBB", 6.0)]


def test_instants_do_not_depend_on_the_session_zone(spark):
    # 02:30 on this day does not exist in the session's zone.
    wall = spark.sql("SELECT TIMESTAMP_NTZ'2024-03-10 02:30:00.000001' AS t")
    want = int(datetime(2024, 3, 10, 2, 30, tzinfo=timezone.utc).timestamp()) * 1_000_000 + 1
    assert wall.select(from_store_time("t")).first()[0] == want


def test_a_bound_may_name_its_zone(spark):
    bound = spark.range(1).select(bound_to_store_time("2024-11-04 09:00:00 Asia/Shanghai")).first()[0]
    assert bound == datetime(2024, 11, 4, 1)


def test_broadcasts_can_be_turned_off(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert not fits_broadcast(spark.range(3))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def message(spark, batch, price):
    """A made-up feed batch of one bar."""
    row = bars(spark, ("AAA", price, 0.0)).withColumns(
        {
            "batch_id": F.lit(batch),
            "seq": F.lit(1),
            "datetime": F.timestamp_seconds(F.lit(1730710800)),
            "received_at": F.timestamp_seconds(F.lit(1730710801)),
            **{c: F.lit(1.0) for c in ("volume", "turnover", "open_interest", "open_price", "high_price", "low_price")},
        }
    )
    return row.select(*[F.col(f.name).cast(f.dataType) for f in BARS.feed_schema.fields])


@pytest.fixture()
def venues(spark):
    return spark.createDataFrame([("ALPX",)], "exchange string")


@pytest.fixture()
def periods(spark):
    return spark.createDataFrame([("1h",)], "interval string")


def test_a_replayed_message_does_not_undo_a_correction(spark, store, venues, periods):
    store.bars.save_feed(message(spark, 5, 10.0), venues, periods)
    store.bars.save(bars(spark, ("AAA", 11.0, 0.0)))
    store.bars.save_feed(message(spark, 5, 10.0), venues, periods)
    assert stored(store) == [("AAA", 11.0)]
    store.bars.save_feed(message(spark, 6, 12.0), venues, periods)
    assert stored(store) == [("AAA", 12.0)]


def test_a_migration_keeps_feed_positions(spark, store, venues, periods):
    store.bars.save_feed(message(spark, 5, 10.0), venues, periods)
    target = MarketStore.create(spark, new_run_folder(spark, "moved"), zone="America/New_York")
    migrate_store_zone(store, target)
    target.bars.save_feed(message(spark, 4, 9.0), venues, periods)
    assert stored(target) == [("AAA", 10.0)]


def test_a_store_remembers_its_zone(spark, venues, periods):
    root = new_run_folder(spark, "new-york")
    MarketStore.create(spark, root, zone="America/New_York").bars.save_feed(message(spark, 1, 1.0), venues, periods)
    again = MarketStore.create(spark, root)
    assert again.zone == "America/New_York"
    listed = again.bars.list_overview().first()
    assert listed.start == datetime(2024, 11, 4, 4)
    assert again.bars.list_overview(instants=True).select(F.unix_seconds("start")).first()[0] == 1730710800
    with pytest.raises(ValueError):
        MarketStore.create(spark, root, zone="UTC")


def test_a_cut_off_overview_write_loses_no_series(spark, store):
    store.bars.save(bars(spark, ("AAA", 1.0, 0.0)))
    broken = store.bars.read_overview().withColumn("count", F.raise_error(F.lit("made-up loss")).cast("long"))
    with pytest.raises(PySparkException):
        store.bars.overview.replace(broken)
    assert [r.symbol for r in store.bars.read_overview().collect()] == ["AAA"]
    store.bars.save(bars(spark, ("BBB", 2.0, 0.0)))
    assert sorted(r.symbol for r in store.bars.read_overview().collect()) == ["AAA", "BBB"]


def test_a_save_refuses_unknown_codes(spark, store, venues, periods):
    rows = bars(spark, ("AAA", 1.0, 0.0))
    with pytest.raises(ValueError):
        store.bars.save(rows.withColumn("exchange", F.lit("alpx")), venues=venues, periods=periods)
    assert stored(store) == []
    store.bars.save(rows, venues=venues, periods=periods)
    assert stored(store) == [("AAA", 1.0)]


def test_an_open_ended_request_expands_to_stored_periods_only(spark):
    data = spark.sql(
        "SELECT 'AAA' symbol, 'X' exchange, explode(array(timestamp_ntz'2024-05-01 10:00:00', timestamp_ntz'2024-05-03 12:00:00')) datetime"
    )
    data = Layout().with_partition_columns(TICKS, data)
    requests = spark.sql(
        "SELECT stack(3, 1L, timestamp_ntz'1970-01-01 00:00:00', timestamp_ntz'2100-01-01 00:00:00',"
        " 2L, timestamp_ntz'2024-05-03 11:00:00', timestamp_ntz'2024-05-03 13:00:00',"
        " 3L, timestamp_ntz'2025-01-01 00:00:00', timestamp_ntz'2026-01-01 00:00:00') AS (request_id, start_dt, end_dt),"
        " 'AAA' symbol, 'X' exchange"
    )
    assert ranges.expand_requests(data, requests, TICKS, Layout()).count() == 4
    counts = ranges.request_counts(data, requests, TICKS, Layout()).orderBy("request_id")
    assert [tuple(r) for r in counts.collect()] == [(1, 2), (2, 1)]
    assert ranges.request_counts(data.limit(0), requests, TICKS, Layout()).isEmpty()


def test_an_import_into_a_filled_store_keeps_feed_positions(spark, store, venues, periods):
    store.bars.save(bars(spark, ("BBB", 1.0, 0.0)))
    positions = bars(spark, ("AAA", 5.0, 0.0), ("AAA", 7.0, 0.0)).withColumns({"batch_id": F.col("close_price").cast("long"), "seq": F.lit(1)})
    store.bars.import_rows(positions)
    assert stored(store) == [("AAA", 7.0), ("BBB", 1.0)]
    store.bars.save_feed(message(spark, 6, 60.0), venues, periods)
    assert stored(store) == [("AAA", 7.0), ("BBB", 1.0)]
    store.bars.save_feed(message(spark, 8, 80.0), venues, periods)
    assert stored(store) == [("AAA", 80.0), ("BBB", 1.0)]
    store.bars.import_rows(positions)  # replaces the row, but batch 8 has been seen
    store.bars.save_feed(message(spark, 8, 80.0), venues, periods)
    assert stored(store) == [("AAA", 7.0), ("BBB", 1.0)]


def test_an_import_stores_the_latest_of_repeated_keys(spark, store):
    rows = bars(spark, *[("AAA", float(k), 0.0) for k in range(9)], ("BBB", 1.0, 0.0))
    store.bars.import_rows(rows.withColumns({"batch_id": (F.col("close_price") % 7).cast("long"), "seq": F.lit(1)}).repartition(4))
    assert stored(store) == [("AAA", 6.0), ("BBB", 1.0)]


@pytest.mark.parametrize("zone", ["Japan", "Singapore", "PRC", "EST", "+09:00", "Z"])
def test_bounds_in_any_known_zone_are_converted(spark, zone):
    hours = {"Japan": 0, "Singapore": 1, "PRC": 1, "EST": 14, "+09:00": 0, "Z": 9}[zone]
    bound = spark.range(1).select(bound_to_store_time(f"2024-11-04 09:00:00 {zone}")).first()[0]
    assert bound == datetime(2024, 11, 4, hours)


def test_a_bound_in_an_unknown_zone_fails(spark):
    with pytest.raises(PySparkException):
        spark.range(1).select(bound_to_store_time("2024-11-04 09:00:00 Nowhere")).first()


def test_minute_bars_in_an_hour_that_the_session_zone_skips(spark):
    ticks = spark.sql(
        "SELECT 'AAA' symbol, 'X' exchange, explode(array(timestamp_ntz'2024-03-10 02:30:07.5', timestamp_ntz'2024-03-10 03:30:00',"
        " timestamp_ntz'2024-03-10 03:30:59.9')) datetime, 1D last_price, 0D open_interest, 5D volume, 5D turnover"
    )
    made = minute_bars(ticks).orderBy("datetime").select("datetime", "volume").collect()
    assert [tuple(r) for r in made] == [(datetime(2024, 3, 10, 2, 30), 5.0), (datetime(2024, 3, 10, 3, 30), 0.0)]
