"""The replay of the overview a row-by-row store would keep, against a plain
Python store that applies the accepted feed batches one at a time.

Which batches are accepted comes from the quarantine job (itself checked
against SQL); everything else is recomputed here from the raw tables.
"""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import timezone

import pyarrow.parquet as pq
import pytest

from tickvault import BARS, TICKS
from tickvault.plans import saves


def _table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _naive_utc(ts):
    """A feed instant as UTC wall-clock time, the store time of a UTC store."""
    return ts.astimezone(timezone.utc).replace(tzinfo=None)


def _python_replay(folder, kind, rejected_batches, stream):
    series = list(kind.series)
    stored = defaultdict(set)
    for r in _table(folder, kind.data_table):
        stored[tuple(r[c] for c in series)].add(r["datetime"])
    overview = {
        tuple(r[c] for c in series): (r["count"], r["start_dt"], r["end_dt"]) for r in _table(folder, kind.overview_table)
    }
    batches = defaultdict(list)
    for r in _table(folder, kind.feed_table):
        if r["batch_id"] not in rejected_batches:
            batches[r["batch_id"]].append(r)
    for batch_id in sorted(batches):
        rows = sorted(batches[batch_id], key=lambda r: r["seq"])
        times = [_naive_utc(r["datetime"]) for r in rows]
        for r, t in zip(rows, times):
            stored[tuple(r[c] for c in series)].add(t)
        first = tuple(rows[0][c] for c in series)
        n, f, last = len(rows), times[0], times[-1]
        if first not in overview:
            overview[first] = (n, f, last)
        elif stream:
            count, start, _ = overview[first]
            overview[first] = (count + n, start, last)
        else:
            _, start, end = overview[first]
            overview[first] = (len(stored[first]), min(start, f), max(end, last))
    return overview


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "kind,job,quarantine,stream",
    [
        (BARS, saves.bar_reference_overview_replay, saves.bar_feed_quarantine, False),
        (TICKS, saves.tick_reference_overview_replay, saves.tick_feed_quarantine, True),
    ],
    ids=["bars", "ticks"],
)
def test_replay_matches_row_by_row_store(spark, data_root, sf, kind, job, quarantine, stream):
    folder = os.path.join(data_root, sf)
    rejected = {r["batch_id"] for r in quarantine(spark, folder).select("batch_id").distinct().collect()}
    want = _python_replay(folder, kind, rejected, stream)
    got = {
        tuple(r[c] for c in kind.series): (r["count"], r["start_dt"], r["end_dt"])
        for r in job(spark, folder).collect()
    }
    assert got == want
