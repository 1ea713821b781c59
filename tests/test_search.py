"""Keyword search against a plain-Python restatement."""

import os
from collections import defaultdict

import pytest

from stancewatch import jobs
from stancewatch.sources import tables as src
from tests.test_scoring import tokenize


def _expected_pairs(raw, watchlist):
    terms = {w.query_rank: (w.candidate, w.query, set(tokenize(w.query))) for w in watchlist if w.query is not None}
    tokens_of = defaultdict(list)
    for r in raw:
        tokens_of[r.post_id].append(set(tokenize(r.title)) | set(tokenize(r.selftext)))
    out = set()
    for pid, landings in tokens_of.items():
        for rank, (cand, query, t) in terms.items():
            if t and any(t <= toks for toks in landings):
                out.add((pid, rank, cand, query))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_match_keywords(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    raw = src.scan_raw_posts(spark, src.table_path(d, "raw_posts")).collect()
    wl = src.load_watchlist(spark, src.table_path(d, "watchlist")).collect()
    got = {tuple(r) for r in jobs.match_keywords(spark, d).collect()}
    assert got == _expected_pairs(raw, wl)


def test_latest_per_query(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    raw = src.scan_raw_posts(spark, src.table_path(d, "raw_posts")).collect()
    wl = src.load_watchlist(spark, src.table_path(d, "watchlist")).collect()
    latest = {}
    for r in raw:
        if r.author is not None and (r.post_id not in latest or r.fetched_at > latest[r.post_id].fetched_at):
            latest[r.post_id] = r
    per_rank = defaultdict(list)
    for pid, rank, _, _ in _expected_pairs(raw, wl):
        if pid in latest:
            per_rank[rank].append(latest[pid])
    expected = set()
    for rank, rows in per_rank.items():
        rows.sort(key=lambda r: (-r.created_utc, r.post_id))
        for i, r in enumerate(rows[:250], start=1):
            expected.add((rank, i, r.post_id, r.created_utc, r.score))
    got = {tuple(r) for r in jobs.latest_per_query(spark, d).collect()}
    assert got == expected
