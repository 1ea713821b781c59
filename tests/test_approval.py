import datetime as dt

import pytest
from pyspark.sql import functions as F

from stancewatch import jobs, schemas
from stancewatch.operators import approval, approval_sql
from tests.compare import assert_same

ORACLES = {
    "daily_stance": approval_sql.DAILY_STANCE_SQL,
    "daily_totals": approval_sql.DAILY_TOTALS_SQL,
    "daily_shares": approval_sql.DAILY_SHARES_SQL,
    "daily_approval": approval_sql.DAILY_APPROVAL_SQL,
    "collapse_days": approval_sql.COLLAPSE_DAYS_SQL,
    "weekly_approval": approval_sql.WEEKLY_APPROVAL_SQL,
    "monthly_approval": approval_sql.MONTHLY_APPROVAL_SQL,
    "all_time_frames": approval_sql.ALL_TIME_FRAMES_SQL,
    "build_summary": approval_sql.BUILD_SUMMARY_SQL,
    "approval_margin": approval_sql.APPROVAL_MARGIN_SQL,
    "check_summary_keys": approval_sql.CHECK_SUMMARY_KEYS_SQL,
    "approval_trend_7day": approval_sql.APPROVAL_TREND_7DAY_SQL,
    "weekly_approval_change": approval_sql.WEEKLY_APPROVAL_CHANGE_SQL,
    "summary_consistency_check": approval_sql.SUMMARY_CONSISTENCY_CHECK_SQL,
    "approval_by_normalized_candidate": approval_sql.APPROVAL_BY_NORMALIZED_CANDIDATE_SQL,
}


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, ORACLES[name])


@pytest.mark.parametrize("name", ["daily_approval", "approval_margin", "build_summary", "summary_consistency_check"])
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    assert_same(getattr(jobs, name)(spark, odd_dir), odd_dir, ORACLES[name])


def _golden_posts(spark):
    rows = [
        ("A", "2024-06-01 08:00:00", 30, 0.5, 0.1),
        ("A", "2024-06-01 09:00:00", 10, 0.25, 0.2),
        ("A", "2024-06-01 23:59:59", 10, -0.8, 0.4),
        ("A", "2024-06-01 10:00:00", 99, 0.0, 0.1),
        ("A", "2024-06-01 11:00:00", 99, 0.9, 0.5),
        ("A", "2024-06-02 00:00:00", 20, -0.5, 0.0),
        ("A", "2024-06-03 12:00:00", 5, 0.4, 0.3),
        ("A", "2024-06-03 13:00:00", 0, -0.3, 0.3),
        ("A", "2024-06-04 12:00:00", 0, 0.6, 0.3),
        ("B", "2024-06-30 12:00:00", 10, 0.5, 0.1),
        ("B", "2024-06-30 13:00:00", -4, -0.5, 0.1),
        ("B", "2024-07-01 12:00:00", 4, -0.25, 0.1),
        ("B", "2024-07-02 12:00:00", 3, 0.5, 0.1),
        ("B", "2024-07-02 13:00:00", -3, -0.5, 0.1),
    ]
    data = []
    for i, (c, ts, v, p, s) in enumerate(rows):
        t = dt.datetime.strptime(ts, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
        data.append((f"k{i}", f"u{i}", t, "text", v, c, p, s, t.date().replace(day=1)))
    return spark.createDataFrame(data, schemas.POSTS)


A, D = "post approves of candidate", "post disapproves of candidate"


def test_golden_summary(spark):
    got = {
        (r.time_frame, r.candidate, str(r.date), r.opinion): (
            r.votes,
            r.votes_opinion,
            r.weighted_votes_opinion,
            r.total_votes,
            r.total_weighted_votes,
            r.votes_opinion_pct,
            r.weighted_votes_opinion_pct,
        )
        for r in approval.build_summary(_golden_posts(spark)).collect()
    }
    expected = {
        ("Daily", "A", "2024-06-01", A): (40, 40, 17.5, 50, 25.5, 0.8, 0.686),
        ("Daily", "A", "2024-06-01", D): (10, -10, -8.0, 50, 25.5, 0.8, 0.686),
        ("Daily", "A", "2024-06-02", D): (20, -20, -10.0, 20, 10.0, 0.0, 0.0),
        ("Daily", "A", "2024-06-03", A): (5, 5, 2.0, 5, 2.0, 1.0, 1.0),
        ("Daily", "B", "2024-06-30", A): (10, 10, 5.0, 6, 7.0, 1.667, 0.714),
        ("Daily", "B", "2024-07-01", D): (4, -4, -1.0, 4, 1.0, 0.0, 0.0),
        ("Daily", "B", "2024-07-02", A): (3, 3, 1.5, 0, 3.0, 0.0, 0.5),
        ("Weekly", "A", "2024-05-26", "None"): (50, 0, 0.0, 0, 0.0, 0.8, 0.0),
        ("Weekly", "A", "2024-06-02", "None"): (25, 0, 0.0, 0, 0.0, 0.2, 0.0),
        ("Weekly", "B", "2024-06-30", "None"): (10, 0, 0.0, 0, 0.0, 1.3, 0.0),
        ("Monthly", "A", "2024-06-01", "None"): (75, 0, 0.0, 0, 0.0, 0.6, 0.0),
        ("Monthly", "B", "2024-06-01", "None"): (6, 0, 0.0, 0, 0.0, 1.667, 0.0),
        ("Monthly", "B", "2024-07-01", "None"): (4, 0, 0.0, 0, 0.0, 0.75, 0.0),
    }
    assert got == expected
    keys = {r.pk for r in approval.build_summary(_golden_posts(spark)).collect()}
    assert "A_2024-06-01_post approves of candidate_Daily" in keys
    assert "A_2024-05-26_None_Weekly" in keys


def test_null_share_stays_null_before_filling(spark):
    frames = approval.all_time_frames(_golden_posts(spark))
    row = frames.where((F.col("candidate") == "B") & (F.col("date") == F.lit("2024-07-02").cast("date"))).collect()
    assert len(row) == 1 and row[0].votes_opinion_pct is None


def test_half_rounds_away_from_zero(spark):
    from stancewatch.functions.numeric import rounded_ratio

    df = spark.createDataFrame([(1, 40), (-1, 40), (1, 8), (5, 2000), (1, 0)], "n long, d long")
    got = [r[0] for r in df.select(rounded_ratio(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [0.03, -0.03, 0.13, 0.0, None]
