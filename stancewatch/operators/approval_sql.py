"""Reference SQL (DuckDB dialect) for the approval chain.

The statements restate the approval definitions the way they are usually
written, stance groups joined to their daily totals and maxima, over the
``posts`` table; the DataFrame plan in :mod:`stancewatch.operators.approval`
computes the same figures from one per-day aggregate, and the tests run both
and compare.  Shares
are rounded from exact integers, halves away from zero, as in the library.
"""

# Objective posts grouped per candidate, UTC day and stance, weights exact;
# then the day's totals joined back, the day's clamped maximum shares joined
# back, and the surviving days collapsed to one row each.
_CHAIN = """
WITH stance AS (
    SELECT candidate,
           CAST(timezone('UTC', "timestamp") AS DATE) AS date,
           CASE WHEN polarity > 0 THEN 'post approves of candidate'
                ELSE 'post disapproves of candidate' END AS opinion,
           SUM(votes)::BIGINT AS votes,
           SUM(CASE WHEN polarity > 0 THEN 1 ELSE -1 END * votes)::BIGINT AS votes_opinion,
           SUM(votes * CAST(polarity AS DECIMAL(12, 6))) AS weight
    FROM posts
    WHERE polarity != 0 AND subjectivity < 0.5
    GROUP BY ALL
),
totals AS (
    SELECT candidate, date,
           SUM(votes)::BIGINT AS total_votes,
           SUM(ABS(weight)) AS total_weight
    FROM stance
    WHERE candidate IS NOT NULL AND date IS NOT NULL
    GROUP BY candidate, date
),
shares AS (
    SELECT s.candidate, s.date, s.opinion, s.votes, s.votes_opinion,
           s.weight, t.total_votes, t.total_weight,
           CASE WHEN t.total_votes = 0 THEN NULL ELSE
               sign(s.votes_opinion) * sign(t.total_votes)
               * ((2000 * abs(s.votes_opinion::HUGEINT) + abs(t.total_votes::HUGEINT))
                  // (2 * abs(t.total_votes::HUGEINT))) / 1000.0 END AS votes_opinion_pct,
           CASE WHEN t.total_weight = 0 THEN NULL ELSE
               sign(s.weight) * sign(t.total_weight)
               * ((2000 * abs(CAST(s.weight * 1000000 AS HUGEINT))
                   + abs(CAST(t.total_weight * 1000000 AS HUGEINT)))
                  // (2 * abs(CAST(t.total_weight * 1000000 AS HUGEINT)))) / 1000.0 END
               AS weighted_votes_opinion_pct
    FROM stance s
    JOIN totals t ON s.candidate = t.candidate AND s.date = t.date
),
day_max AS (
    SELECT candidate, date,
           MAX(CASE WHEN votes_opinion_pct < 0 THEN 0.0 ELSE votes_opinion_pct END) AS vpct,
           MAX(CASE WHEN weighted_votes_opinion_pct < 0 THEN 0.0 ELSE weighted_votes_opinion_pct END) AS wpct
    FROM shares
    GROUP BY candidate, date
),
approval AS (
    SELECT s.candidate, s.date, s.opinion, s.votes, s.votes_opinion,
           CAST(ROUND(s.weight, 2) AS DOUBLE) + 0.0 AS weighted_votes_opinion,
           s.total_votes,
           CAST(ROUND(s.total_weight, 2) AS DOUBLE) + 0.0 AS total_weighted_votes,
           CAST(m.vpct AS DOUBLE) AS votes_opinion_pct,
           CAST(m.wpct AS DOUBLE) AS weighted_votes_opinion_pct
    FROM shares s
    JOIN day_max m ON s.candidate = m.candidate AND s.date = m.date
    WHERE s.votes > 0
),
days AS (
    SELECT candidate, date,
           COALESCE(MAX(CASE WHEN opinion = 'post approves of candidate' THEN votes END), 0)::BIGINT
               AS approve_votes,
           MAX(total_votes)::BIGINT AS total_votes
    FROM approval
    GROUP BY candidate, date
),
weekly AS (
    SELECT candidate,
           CAST(date - CAST(dayofweek(date) AS INTEGER) AS DATE) AS start_of_week,
           SUM(approve_votes)::HUGEINT AS a, SUM(total_votes)::BIGINT AS total_votes
    FROM days GROUP BY ALL
),
monthly AS (
    SELECT candidate, CAST(date_trunc('month', date) AS DATE) AS month_year,
           SUM(approve_votes)::HUGEINT AS a, SUM(total_votes)::BIGINT AS total_votes
    FROM days GROUP BY ALL
),
weekly_pct AS (
    SELECT candidate, start_of_week,
           CASE WHEN total_votes = 0 THEN NULL ELSE
               sign(a) * sign(total_votes) * ((2000 * abs(a) + abs(total_votes::HUGEINT))
               // (2 * abs(total_votes::HUGEINT))) / 1000.0 END AS votes_opinion_pct,
           total_votes
    FROM weekly
),
monthly_pct AS (
    SELECT candidate, month_year,
           CASE WHEN total_votes = 0 THEN NULL ELSE
               sign(a) * sign(total_votes) * ((2000 * abs(a) + abs(total_votes::HUGEINT))
               // (2 * abs(total_votes::HUGEINT))) / 1000.0 END AS votes_opinion_pct,
           total_votes
    FROM monthly
),
frames AS (
    SELECT candidate, date, opinion, votes, votes_opinion, weighted_votes_opinion,
           total_votes, total_weighted_votes, votes_opinion_pct, weighted_votes_opinion_pct,
           'Daily' AS time_frame
    FROM approval
    UNION ALL
    SELECT candidate, start_of_week, NULL, total_votes, NULL, NULL, NULL, NULL,
           CAST(votes_opinion_pct AS DOUBLE), NULL, 'Weekly'
    FROM weekly_pct
    UNION ALL
    SELECT candidate, month_year, NULL, total_votes, NULL, NULL, NULL, NULL,
           CAST(votes_opinion_pct AS DOUBLE), NULL, 'Monthly'
    FROM monthly_pct
),
summary AS (
    SELECT candidate || '_' || strftime(date, '%Y-%m-%d') || '_' || COALESCE(opinion, 'None')
               || '_' || time_frame AS pk,
           candidate, date, COALESCE(opinion, 'None') AS opinion,
           COALESCE(votes, 0)::BIGINT AS votes,
           COALESCE(votes_opinion, 0)::BIGINT AS votes_opinion,
           COALESCE(weighted_votes_opinion, 0.0) AS weighted_votes_opinion,
           COALESCE(total_votes, 0)::BIGINT AS total_votes,
           COALESCE(total_weighted_votes, 0.0) AS total_weighted_votes,
           COALESCE(votes_opinion_pct, 0.0) AS votes_opinion_pct,
           COALESCE(weighted_votes_opinion_pct, 0.0) AS weighted_votes_opinion_pct,
           time_frame
    FROM frames
)
"""

DAILY_STANCE_SQL = _CHAIN + """
SELECT candidate, date, opinion, votes, votes_opinion, CAST(weight AS DOUBLE) AS weighted_votes_opinion
FROM stance
"""

DAILY_TOTALS_SQL = _CHAIN + """
SELECT candidate, date, total_votes, CAST(total_weight AS DOUBLE) AS total_weighted_votes
FROM totals
"""

DAILY_SHARES_SQL = _CHAIN + """
SELECT candidate, date, opinion, votes, votes_opinion,
       CAST(ROUND(weight, 2) AS DOUBLE) + 0.0 AS weighted_votes_opinion,
       total_votes,
       CAST(ROUND(total_weight, 2) AS DOUBLE) + 0.0 AS total_weighted_votes,
       CAST(votes_opinion_pct AS DOUBLE) AS votes_opinion_pct,
       CAST(weighted_votes_opinion_pct AS DOUBLE) AS weighted_votes_opinion_pct
FROM shares
"""

DAILY_APPROVAL_SQL = _CHAIN + "SELECT * FROM approval"

COLLAPSE_DAYS_SQL = _CHAIN + "SELECT * FROM days"

WEEKLY_APPROVAL_SQL = _CHAIN + """
SELECT candidate, start_of_week, CAST(votes_opinion_pct AS DOUBLE) AS votes_opinion_pct, total_votes
FROM weekly_pct
"""

MONTHLY_APPROVAL_SQL = _CHAIN + """
SELECT candidate, month_year, CAST(votes_opinion_pct AS DOUBLE) AS votes_opinion_pct, total_votes
FROM monthly_pct
"""

ALL_TIME_FRAMES_SQL = _CHAIN + "SELECT * FROM frames"

BUILD_SUMMARY_SQL = _CHAIN + "SELECT * FROM summary"

APPROVAL_MARGIN_SQL = f"""
WITH days AS (SELECT *, CAST(date_trunc('month', date) AS DATE) AS month_year FROM ({COLLAPSE_DAYS_SQL})),
sums AS (
    SELECT candidate, month_year, COUNT(*) AS n_days, SUM(approve_votes)::DOUBLE AS a, SUM(total_votes)::DOUBLE AS t
    FROM days GROUP BY ALL
), errors AS (
    SELECT s.candidate, s.month_year, n_days, t, CASE WHEN t <> 0 THEN a / t END AS approval,
           SUM(CASE WHEN t <> 0 THEN pow(approve_votes - a / t * total_votes, 2) END) AS squares
    FROM sums s JOIN days d ON s.candidate = d.candidate AND s.month_year = d.month_year
    GROUP BY s.candidate, s.month_year, n_days, a, t
), spread AS (
    SELECT *, CASE WHEN n_days > 1 THEN sqrt(n_days / (n_days - 1) * squares) / abs(t) END AS e FROM errors
)
SELECT candidate, month_year, n_days, approval, CASE WHEN e < 0.000001 THEN 0 ELSE e END AS std_error,
       approval - 1.96 * std_error AS low, approval + 1.96 * std_error AS high
FROM spread
"""

CHECK_SUMMARY_KEYS_SQL = _CHAIN + """
SELECT pk, COUNT(*)::BIGINT AS n FROM summary GROUP BY pk HAVING COUNT(*) > 1
"""

APPROVAL_TREND_7DAY_SQL = _CHAIN + """
SELECT d.candidate, d.date,
       SUM(o.approve_votes)::BIGINT AS approve_7d,
       SUM(o.total_votes)::BIGINT AS total_7d,
       CASE WHEN SUM(o.total_votes) = 0 THEN NULL ELSE
           CAST(sign(SUM(o.approve_votes)) * sign(SUM(o.total_votes))
           * ((2000 * abs(SUM(o.approve_votes)::HUGEINT) + abs(SUM(o.total_votes)::HUGEINT))
              // (2 * abs(SUM(o.total_votes)::HUGEINT))) / 1000.0 AS DOUBLE) END AS pct_7d
FROM days d
JOIN days o ON o.candidate = d.candidate AND o.date BETWEEN d.date - 6 AND d.date
GROUP BY d.candidate, d.date
"""

WEEKLY_APPROVAL_CHANGE_SQL = _CHAIN + """
SELECT w.candidate, w.start_of_week, CAST(w.votes_opinion_pct AS DOUBLE) AS votes_opinion_pct,
       p.start_of_week AS prev_week, CAST(p.votes_opinion_pct AS DOUBLE) AS prev_pct,
       CAST(w.votes_opinion_pct AS DOUBLE) - CAST(p.votes_opinion_pct AS DOUBLE) AS change
FROM weekly_pct w
LEFT JOIN weekly_pct p
  ON p.candidate = w.candidate
 AND p.start_of_week = (SELECT MAX(q.start_of_week) FROM weekly_pct q
                        WHERE q.candidate = w.candidate AND q.start_of_week < w.start_of_week)
"""

SUMMARY_CONSISTENCY_CHECK_SQL = _CHAIN + """
, d AS (
    SELECT candidate, SUM(t)::BIGINT AS daily_total FROM (
        SELECT candidate, date, MAX(total_votes) AS t FROM summary WHERE time_frame = 'Daily'
        GROUP BY candidate, date) GROUP BY candidate
), p AS (
    SELECT candidate,
           SUM(CASE WHEN time_frame = 'Weekly' THEN votes END)::BIGINT AS weekly_total,
           SUM(CASE WHEN time_frame = 'Monthly' THEN votes END)::BIGINT AS monthly_total
    FROM summary WHERE time_frame IN ('Weekly', 'Monthly') GROUP BY candidate
)
SELECT COALESCE(d.candidate, p.candidate) AS candidate, daily_total, weekly_total, monthly_total,
       COALESCE(daily_total = weekly_total AND weekly_total = monthly_total, FALSE) AS consistent
FROM d FULL OUTER JOIN p ON d.candidate = p.candidate
"""

# The same chain over posts whose candidate names are trimmed.
APPROVAL_BY_NORMALIZED_CANDIDATE_SQL = (
    "WITH posts AS (SELECT * REPLACE (trim(candidate, ' ') AS candidate) FROM main.posts),\n"
    + _CHAIN.replace("WITH stance AS", "stance AS", 1)
    + "SELECT * FROM summary"
)
