import pytest

from stancewatch import jobs
from stancewatch.operators import monitoring_sql as m
from tests.compare import assert_same

ORACLES = {
    "mention_volume_daily": m.MENTION_VOLUME_DAILY_SQL,
    "share_of_voice_daily": m.SHARE_OF_VOICE_DAILY_SQL,
    "top_posts_per_candidate_day": m.TOP_POSTS_PER_CANDIDATE_DAY_SQL,
    "author_activity": m.AUTHOR_ACTIVITY_SQL,
    "top_authors": m.TOP_AUTHORS_SQL,
    "polarity_histogram": m.POLARITY_HISTOGRAM_SQL,
    "filtered_out_share": m.FILTERED_OUT_SHARE_SQL,
    "mention_bursts": m.MENTION_BURSTS_SQL,
    "store_integrity_check": m.STORE_INTEGRITY_CHECK_SQL,
    "validate_raw_posts": m.VALIDATE_RAW_POSTS_SQL,
    "compose_texts": m.COMPOSE_TEXTS_SQL,
    "duplicate_landings": m.DUPLICATE_LANDINGS_SQL,
    "late_arrivals": m.LATE_ARRIVALS_SQL,
    "drop_last_row": m.DROP_LAST_ROW_SQL,
    "label_conflicts": m.LABEL_CONFLICTS_SQL,
    "scan_raw_posts": m.SCAN_RAW_POSTS_SQL,
    "scan_search_responses": m.SCAN_SEARCH_RESPONSES_SQL,
    "load_labeled_sample": m.LOAD_LABELED_SAMPLE_SQL,
    "top_per_day": m.TOP_PER_DAY_SQL,
    "sort_posts": m.SORT_POSTS_SQL,
    "backfill_gap_days": m.BACKFILL_GAP_DAYS_SQL,
    "watchlist_name_conflicts": m.WATCHLIST_NAME_CONFLICTS_SQL,
    "author_concentration_daily": m.AUTHOR_CONCENTRATION_DAILY_SQL,
}


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, ORACLES[name])


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    assert_same(getattr(jobs, name)(spark, odd_dir), odd_dir, ORACLES[name])
