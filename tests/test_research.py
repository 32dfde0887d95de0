"""Histories, snapshots, merged files and runs of quotes, on rows made up for the tests."""

import os

from helpers import assert_same_rows, duckdb_over
from pyspark.sql import functions as F

from tickvault.operators import backtest, compare, quotes
from tickvault.plans.research import recorded_bars, tick_price_distribution
from tickvault.plans.sql import reference_sql
from tickvault.schemas import BUCKET, PERIOD, TICKS


def ticks(spark, *rows):
    """Ticks of series ``AAA`` and ``BBB``: symbol, time and price."""
    made = spark.createDataFrame(rows, "symbol string, at string, last_price double")
    return made.select("symbol", F.lit("X").alias("exchange"), F.col("at").cast("timestamp_ntz").alias("datetime"), "last_price").withColumns(
        {"bid_price_1": F.col("last_price"), "ask_price_1": F.col("last_price") + 1}
    )


def test_a_history_gives_back_the_store_of_any_batch(spark, data_root):
    folder = os.path.join(data_root, "odd")
    history, con = recorded_bars(spark, folder), duckdb_over(folder)
    batches = [r[0] for r in con.sql("SELECT DISTINCT batch_id FROM bar_feed ORDER BY 1").fetchall()]
    for batch in (batches[0] - 1, batches[len(batches) // 2], batches[-1]):
        then = f"SELECT * FROM read_parquet('{folder}/bar_feed.parquet') WHERE batch_id <= {batch}"
        con.execute(f"CREATE OR REPLACE VIEW bar_feed AS {then}")
        known = history.as_known(batch)
        assert_same_rows(known, con, reference_sql("stored_bars_after_save"))
        held = f"(known_from IS NULL OR known_from <= {batch}) AND (known_until IS NULL OR known_until > {batch})"
        assert_same_rows(history.versions().where(held).select(known.columns), con, reference_sql("stored_bars_after_save"))


def test_a_snapshot_finds_series_that_were_silent_for_long(spark, store):
    rows = [("AAA", f"2024-03-{day:02} 10:00:00", float(day)) for day in range(1, 29)]
    store.ticks.save(ticks(spark, *rows, ("BBB", "2023-01-05 09:00:00", 7.0), ("CCC", "2024-03-20 12:00:01", 8.0)))

    def at(moment):
        return {r.symbol: r.last_price for r in store.ticks.snapshot(moment).collect()}

    assert at("2024-03-20 12:00:00") == {"AAA": 20.0, "BBB": 7.0}
    assert at("2024-03-20 12:00:01") == {"AAA": 20.0, "BBB": 7.0, "CCC": 8.0}
    assert at("2023-01-05 08:59:59") == {}


def test_merging_files_changes_no_row(spark, store):
    for k in range(4):
        store.ticks.save(ticks(spark, *[("AAA", f"2024-03-0{1 + j % 2} 10:0{j}:0{k}", float(j)) for j in range(6)]))

    def files():
        return store.ticks.data.read().select(BUCKET, PERIOD, "_metadata.file_path").distinct().groupBy(PERIOD).count().collect()

    before, listed = sorted(map(repr, store.ticks.data.read().collect())), store.ticks.read_overview().collect()
    assert max(r["count"] for r in files()) > 1
    assert store.ticks.compact() == 2 and store.ticks.compact() == 0
    assert [r["count"] for r in files()] == [1, 1]
    assert sorted(map(repr, store.ticks.data.read().collect())) == before and store.ticks.read_overview().collect() == listed
    assert store.ticks.compact(file_bytes=4000) == 0


def test_a_run_of_quotes_crosses_hours_and_days(spark):
    still = [("AAA", f"2024-03-0{day} {hour}:00:00", 5.0) for day in (1, 2) for hour in (10, 11, 12)]
    moving = [("BBB", f"2024-03-01 10:0{k}:00", float(k // 4)) for k in range(9)]
    found = quotes.stuck_quotes(ticks(spark, *still, ("AAA", "2024-03-02 12:30:00", 6.0), *moving), least=4).collect()
    assert sorted((r.symbol, r.ticks, r.bid_price_1) for r in found) == [("AAA", 6, 5.0), ("BBB", 4, 0.0), ("BBB", 4, 1.0)]


def test_swapping_stores_swaps_added_and_removed(spark):
    def stored(*rows):
        made = ticks(spark, *rows)
        return made.select([F.col(f.name) if f.name in made.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in TICKS.schema])

    old = stored(("AAA", "2024-03-01 10:00:00", 1.0), ("AAA", "2024-03-02 10:00:00", 1.0), ("BBB", "2024-03-02 10:00:00", 1.0))
    new = old.where("symbol = 'AAA'").withColumn("name", F.when(F.to_date("datetime") == "2024-03-02", F.lit("")))
    for a, b, counts in ((old, new, (0, 1, 0)), (new, old, (1, 0, 0))):
        found = {(r.symbol, str(r.day)): (r.added, r.removed, r.changed) for r in compare.differing_days(a, b, TICKS).collect()}
        assert found == {("AAA", "2024-03-02"): (0, 0, 1), ("BBB", "2024-03-02"): counts}


def test_a_sweep_does_not_depend_on_its_blocks(spark, data_root, monkeypatch):
    folder = os.path.join(data_root, "odd")
    monkeypatch.setattr(backtest, "BLOCK_BARS", 37)
    found = backtest.average_crossings(spark.read.parquet(f"{folder}/bar_data.parquet"))
    assert_same_rows(found, duckdb_over(folder), reference_sql("average_crossing_results"))


def test_deleted_and_corrected_prices_leave_the_quantiles(spark, store):
    store.ticks.save(ticks(spark, ("AAA", "2024-03-01 10:00:00", 1.0), ("BBB", "2024-03-01 10:00:00", 5.0)))
    assert {(r.symbol, r["count"], r.top) for r in store.ticks.price_overview(top=1.0).collect()} == {("AAA", 1, 1.0), ("BBB", 1, 5.0)}
    store.ticks.save(ticks(spark, ("AAA", "2024-03-01 10:00:00", 3.0), ("AAA", "2024-03-02 10:00:00", 2.0)))
    store.ticks.delete(symbol="BBB", exchange="X")
    assert {(r.symbol, r["count"], r.top) for r in store.ticks.price_overview(top=1.0).collect()} == {("AAA", 2, 3.0)}
