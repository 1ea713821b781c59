"""Streams must give the same tables whatever the batching, and survive a
stop and restart from their checkpoint without loss or duplicates."""

import os

import pyarrow.parquet as pq
import pytest

from stancewatch import jobs
from stancewatch.operators import search


def _land(folder, table, parts, start=0, stop=None):
    """Write slices of the feed, in landing order, as separate files."""
    rows = table.sort_by("fetched_at")
    n = rows.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    os.makedirs(folder, exist_ok=True)
    for i in range(parts)[start:stop]:
        pq.write_table(rows.slice(bounds[i], bounds[i + 1] - bounds[i]), os.path.join(folder, f"landing-{i:03d}.parquet"))


@pytest.fixture(scope="module")
def feed(data_root):
    return pq.read_table(os.path.join(data_root, "sf0.01", "raw_posts.parquet"))


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


STREAMS = [
    "stream_ingest",
    "stream_refresh_summary",
    "stream_backfill_responses",
    "stream_first_landings",
    "stream_validate_landings",
    "stream_late_monitor",
    "stream_daily_mentions",
]


@pytest.mark.parametrize("name", STREAMS)
def test_jobs_go_on_where_they_stopped(spark, data_root, tmp_path, name):
    """The feed lands in two parts with a stop between them."""
    source = os.path.join(data_root, "sf0.001")
    tables = tmp_path / "tables"
    tables.mkdir()
    for table in ("posts", "watchlist", "lexicon", "modifiers"):
        os.symlink(f"{source}/{table}.parquet", tables / f"{table}.parquet")
    run, state = getattr(jobs, name), str(tmp_path / "state")
    for start in (0, 1):
        for table in ("raw_posts", "search_responses"):
            _land(tables / f"{table}.parquet", pq.read_table(f"{source}/{table}.parquet"), 2, start, start + 1)
        found = run(spark, str(tables), state)
    expected = run(spark, source)
    assert _rows(found, expected.columns) == _rows(expected, expected.columns)
    again = run(spark, str(tables), state)
    assert _rows(again, expected.columns) == _rows(expected, expected.columns)
