"""Posts whose text changes between landings, stored rows with odd months, and
runs that keep their state.  All posts are made up for the tests."""

import datetime as dt

from stancewatch import jobs
from stancewatch.operators.approval import build_summary
from stancewatch.operators.search import match_keywords
from stancewatch.sources.tables import load_watchlist

EARLY, LATE = dt.datetime(2024, 6, 1), dt.datetime(2024, 6, 2)


def _landed(spark, rows):
    return spark.createDataFrame(rows, "post_id long, author string, created_utc long, score long, title string, selftext string, fetched_at timestamp")


def test_terms_of_different_landings_do_not_add_up(spark):
    posts = _landed(spark, [(1, "a", 0, 1, "zzz", None, EARLY), (1, "a", 0, 1, "qqq", None, LATE), (2, "a", 0, 1, "zzz", "Qqq!", EARLY)])
    watchlist = spark.createDataFrame([(0, "C", "zzz qqq")], "query_rank long, candidate string, query string")
    assert [row.post_id for row in match_keywords(posts, watchlist).collect()] == [2]


def test_refresh_again_appends_nothing_and_equals_the_full_summary(spark, odd_dir, tmp_path):
    state = str(tmp_path / "state")
    first = sorted(map(str, jobs.recurring_refresh(spark, odd_dir, state).collect()))
    stored = jobs._store(spark, odd_dir, f"{state}/posts")
    n = stored.appended().count()
    assert sorted(map(str, jobs.recurring_refresh(spark, odd_dir, state).collect())) == first
    assert stored.appended().count() == n
    assert sorted(map(str, build_summary(stored.read()).select(*jobs.build_summary(spark, odd_dir).columns).collect())) == first


def test_csv_columns_are_found_by_name(spark, tmp_path):
    (tmp_path / "watchlist.csv").write_text("query,candidate,query_rank\nzzz,C,3\n")
    row = load_watchlist(spark, str(tmp_path / "watchlist.csv"), "csv").first()
    assert (row.query_rank, row.candidate, row.query) == (3, "C", "zzz")
