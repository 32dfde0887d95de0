"""Each store job against the DuckDB statement that says what it returns.

Both the small exported tables and the odd copy (nulls, repeated rows,
repeated keys) are used; rows are compared as multisets, instants as epoch
microseconds.
"""

from __future__ import annotations

import os

import pytest
from helpers import duckdb_over

from tickvault.plans import audits, loads, maintenance, research, saves

# (job, statement stating its result)
JOBS = [
    (saves.bar_bulk_save, "stored_bars_after_save"),
    (saves.tick_bulk_save, "stored_ticks_after_save"),
    (saves.bar_overview_after_bulk_save, "bar_overview_after_save"),
    (saves.tick_overview_after_bulk_save, "tick_overview_after_save"),
    (saves.bar_overview_increment, "bar_overview_incremented"),
    (saves.tick_overview_increment, "tick_overview_incremented"),
    (saves.bar_overview_first_write, "bar_overview_new_series"),
    (saves.tick_overview_first_write, "tick_overview_new_series"),
    (saves.conform_bars, "accepted_bar_messages"),
    (saves.conform_ticks, "accepted_tick_messages"),
    (saves.latest_bar_per_key, "latest_bars"),
    (saves.latest_tick_per_key, "latest_ticks"),
    (saves.bar_feed_quarantine, "bar_feed_rejections"),
    (saves.tick_feed_quarantine, "tick_feed_rejections"),
    (saves.bar_save_batch_report, "bar_batch_outcomes"),
    (saves.tick_save_batch_report, "tick_batch_outcomes"),
    (saves.bar_revision_changes, "bar_value_changes"),
    (saves.tick_revision_changes, "tick_value_changes"),
    (loads.bar_range_load, "bar_week_load"),
    (loads.tick_range_load, "tick_week_load"),
    (loads.bar_range_load_aware_bounds, "bar_week_load_aware"),
    (loads.bar_range_load_many, "bar_requests_answered"),
    (loads.tick_range_load_many, "tick_requests_answered"),
    (loads.bar_range_load_many_after_save, "bar_requests_after_save"),
    (loads.tick_range_load_many_after_save, "tick_requests_after_save"),
    (loads.flagship_bar_load, "bar_week_after_save"),
    (loads.flagship_tick_load, "tick_week_after_save"),
    (loads.range_request_counts, "request_row_counts"),
    (maintenance.bar_series_delete, "bar_delete_counts"),
    (maintenance.tick_series_delete, "tick_delete_counts"),
    (maintenance.bar_data_after_deletes, "bars_left_after_deletes"),
    (maintenance.tick_data_after_deletes, "ticks_left_after_deletes"),
    (maintenance.bar_overview_after_deletes, "bar_overview_left_after_deletes"),
    (maintenance.tick_overview_after_deletes, "tick_overview_left_after_deletes"),
    (maintenance.bar_series_reimport, "bars_reimported"),
    (maintenance.tick_series_reimport, "ticks_reimported"),
    (maintenance.bar_overview_after_reimport, "bar_overview_reimported"),
    (saves.bar_split_adjustment, "bars_split_adjusted"),
    (saves.tick_history_import, "ticks_with_history"),
    (saves.minute_bars_save_from_ticks, "bars_with_built_minutes"),
    (audits.bar_backfill_plan, "bar_history_holes"),
    (research.bar_version_history, "bar_versions"),
    (research.market_snapshot, "ticks_at_moment"),
    (research.bar_opening_quotes, "bars_with_quotes"),
    (research.tick_stuck_quotes, "quotes_standing_still"),
    (research.tick_price_spikes, "ticks_far_from_their_day"),
    (research.store_comparison, "days_that_differ"),
    (research.strategy_parameter_sweep, "average_crossing_results"),
    (maintenance.bar_overview_list, "bar_overview_listed"),
    (maintenance.tick_overview_list, "tick_overview_listed"),
    (maintenance.bar_overview_rebuild, "bar_series_summary"),
    (maintenance.tick_overview_rebuild, "tick_series_summary"),
    (maintenance.store_maintenance_run, "maintenance_overviews"),
    (maintenance.store_zone_migration, "new_york_migrated_overviews"),
    (audits.bar_overview_drift_audit, "bar_overview_drift"),
    (audits.tick_overview_drift_audit, "tick_overview_drift"),
    (audits.series_row_counts, "stored_rows_per_series"),
    (audits.series_catalog, "instrument_catalog"),
    (audits.unknown_codes, "codes_not_listed"),
    (audits.from_store_time_job, "new_york_epochs"),
    (audits.to_store_time_job, "new_york_feed_times"),
    (audits.store_zone_collisions, "new_york_collisions"),
]

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, duckdb_over(folder)


KEY_ESTIMATE_EXACT = """
SELECT symbol, exchange, count(DISTINCT datetime) AS exact_keys FROM tick_feed
WHERE symbol IS NOT NULL AND exchange IS NOT NULL AND datetime IS NOT NULL GROUP BY ALL
"""


def test_tick_key_estimate_is_close_to_exact(spark, tables):
    folder, con = tables
    exact = {(s, e): n for s, e, n in con.sql(KEY_ESTIMATE_EXACT).fetchall()}
    got = {(r.symbol, r.exchange): r.est_keys for r in audits.tick_feed_key_estimate(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for series, n in exact.items():
        assert abs(got[series] - n) <= 0.05 * n, (series, got[series], n)
