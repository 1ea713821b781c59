"""Reference SQL (DuckDB dialect) for the store-monitoring and landed-post
queries, restated over the raw tables for the tests to compare against."""

_UTC_DATE = "CAST(timezone('UTC', \"timestamp\") AS DATE)"

MENTION_VOLUME_DAILY_SQL = f"""
SELECT candidate, {_UTC_DATE} AS date,
       COUNT(*)::BIGINT AS n_posts,
       COUNT(DISTINCT user_id)::BIGINT AS n_authors,
       SUM(votes)::BIGINT AS votes
FROM posts WHERE "timestamp" IS NOT NULL
GROUP BY ALL
"""

SHARE_OF_VOICE_DAILY_SQL = f"""
WITH v AS (
    SELECT candidate, {_UTC_DATE} AS date, COUNT(*) AS n_posts, SUM(votes) AS votes
    FROM posts WHERE "timestamp" IS NOT NULL AND candidate IS NOT NULL GROUP BY ALL
), d AS (SELECT date, SUM(n_posts) AS dp, SUM(votes) AS dv FROM v GROUP BY date)
SELECT v.candidate, v.date,
       CAST(v.n_posts AS DOUBLE) / d.dp AS post_share,
       CASE WHEN d.dv = 0 OR d.dv IS NULL THEN NULL ELSE CAST(v.votes AS DOUBLE) / d.dv END AS vote_share
FROM v JOIN d USING (date)
"""

TOP_POSTS_PER_CANDIDATE_DAY_SQL = f"""
SELECT candidate, date, rank::INTEGER AS rank, pk, votes, text FROM (
    SELECT candidate, {_UTC_DATE} AS date, pk, votes, text,
           row_number() OVER (PARTITION BY candidate, {_UTC_DATE}
                              ORDER BY votes DESC NULLS LAST, pk ASC) AS rank
    FROM posts WHERE candidate IS NOT NULL AND "timestamp" IS NOT NULL
) WHERE rank <= 3
"""

_AUTHORS = """
WITH a AS (
    SELECT user_id, COUNT(*)::BIGINT AS n_posts, COUNT(DISTINCT candidate)::BIGINT AS n_candidates,
           SUM(votes)::BIGINT AS votes, MIN("timestamp") AS first_post, MAX("timestamp") AS last_post
    FROM posts WHERE user_id IS NOT NULL GROUP BY user_id
)
"""

AUTHOR_ACTIVITY_SQL = _AUTHORS + """
SELECT user_id, n_posts, n_candidates, votes, first_post, last_post,
       CASE WHEN (SELECT SUM(votes) FROM a) = 0 THEN NULL
            ELSE CAST(votes AS DOUBLE) / (SELECT SUM(votes) FROM a) END AS vote_share
FROM a
"""

TOP_AUTHORS_SQL = _AUTHORS + """
SELECT rank::INTEGER AS rank, user_id, n_posts, votes FROM (
    SELECT *, row_number() OVER (ORDER BY n_posts DESC, user_id ASC) AS rank FROM a
) WHERE rank <= 20
"""

POLARITY_HISTOGRAM_SQL = """
SELECT candidate,
       CASE WHEN polarity = 0 THEN 0.0
            ELSE CAST(LEAST(FLOOR(CAST(polarity AS DECIMAL(12, 6)) * 10), 9) AS DOUBLE) / 10 END AS bin,
       polarity = 0 AS is_zero,
       COUNT(*)::BIGINT AS n, SUM(votes)::BIGINT AS votes
FROM posts WHERE polarity IS NOT NULL
GROUP BY ALL
"""

FILTERED_OUT_SHARE_SQL = f"""
SELECT candidate, {_UTC_DATE} AS date,
       COALESCE(SUM(votes), 0)::BIGINT AS votes_all,
       COALESCE(SUM(votes) FILTER (WHERE polarity = 0), 0)::BIGINT AS votes_neutral,
       COALESCE(SUM(votes) FILTER (WHERE polarity != 0 AND subjectivity >= 0.5), 0)::BIGINT AS votes_subjective,
       COALESCE(SUM(votes) FILTER (WHERE polarity IS NULL OR (polarity != 0 AND subjectivity IS NULL)), 0)::BIGINT
           AS votes_unscored,
       COALESCE(SUM(votes) FILTER (WHERE polarity != 0 AND subjectivity < 0.5), 0)::BIGINT AS votes_counted
FROM posts WHERE candidate IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY ALL
"""

MENTION_BURSTS_SQL = f"""
WITH days AS (
    SELECT candidate, {_UTC_DATE} AS date, COUNT(*) AS n_posts
    FROM posts WHERE candidate IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT candidate, UNNEST(generate_series(MIN(date), MAX(date), INTERVAL 1 DAY))::DATE AS date FROM days GROUP BY candidate
), filled AS (
    SELECT candidate, date, COALESCE(n_posts, 0) AS n_posts,
           AVG(COALESCE(n_posts, 0)) OVER w AS mean_before, COUNT(*) OVER w AS days_before
    FROM calendar LEFT JOIN days USING (candidate, date)
    WINDOW w AS (PARTITION BY candidate ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT candidate, date, n_posts, mean_before,
       (SELECT pk FROM posts p WHERE p.candidate = f.candidate AND {_UTC_DATE} = f.date
        ORDER BY votes DESC NULLS LAST, pk LIMIT 1) AS top_pk
FROM filled f WHERE days_before = 28 AND n_posts >= 10 AND n_posts > 3 * mean_before
"""

STORE_INTEGRITY_CHECK_SQL = f"""
SELECT pk, rule FROM (
    SELECT pk, 'pk_mismatch' AS rule FROM posts
    WHERE NOT COALESCE(pk = user_id || '_' || strftime(timezone('UTC', "timestamp"), '%Y-%m-%d %H:%M:%S')
                            || '_' || candidate, FALSE)
    UNION ALL
    SELECT pk, 'month_mismatch' FROM posts
    WHERE NOT COALESCE(post_month = CAST(date_trunc('month', {_UTC_DATE}) AS DATE), FALSE)
    UNION ALL
    SELECT pk, 'polarity_range' FROM posts WHERE NOT COALESCE(polarity BETWEEN -1 AND 1, FALSE)
    UNION ALL
    SELECT pk, 'subjectivity_range' FROM posts WHERE NOT COALESCE(subjectivity BETWEEN 0 AND 1, FALSE)
)
"""

VALIDATE_RAW_POSTS_SQL = """
SELECT post_id, fetched_at,
       CASE WHEN author IS NULL THEN 'null_author'
            WHEN created_utc IS NULL THEN 'null_created'
            ELSE 'null_title' END AS reason
FROM raw_posts WHERE author IS NULL OR created_utc IS NULL OR title IS NULL
"""

COMPOSE_TEXTS_SQL = """
SELECT DISTINCT post_id, fetched_at,
       CASE WHEN length(COALESCE(selftext, '')) > 1 THEN title || ': ' || COALESCE(selftext, '') ELSE title END
           AS live_text,
       CASE WHEN length(replace(replace(COALESCE(selftext, ''), '[removed]', ''), '[deleted]', '')) > 0
            THEN title || ': ' || replace(replace(COALESCE(selftext, ''), '[removed]', ''), '[deleted]', '')
            ELSE title END AS backfill_text
FROM raw_posts
"""

DUPLICATE_LANDINGS_SQL = """
WITH d AS (
    SELECT post_id, author, created_utc, score, title, selftext, fetched_at, COUNT(*) AS n
    FROM raw_posts GROUP BY ALL
), f AS (SELECT post_id, MIN(fetched_at) AS first_fetch FROM raw_posts GROUP BY post_id)
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS day,
       SUM(n)::BIGINT AS landings,
       SUM(n - 1)::BIGINT AS exact_copies,
       COUNT(*) FILTER (WHERE d.fetched_at > f.first_fetch)::BIGINT AS refetches
FROM d JOIN f USING (post_id)
GROUP BY 1
"""

LATE_ARRIVALS_SQL = """
WITH first AS (
    SELECT post_id, MIN(fetched_at) AS fetched_at, arg_min(created_utc, fetched_at) AS created_utc
    FROM raw_posts GROUP BY post_id
), lagged AS (
    SELECT CAST(date_trunc('month', CAST(to_timestamp(created_utc) AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month,
           epoch_us(fetched_at) / 1e6 - created_utc AS lag
    FROM first
)
SELECT month, COUNT(*)::BIGINT AS n_posts,
       COUNT(*) FILTER (WHERE lag > 604800)::BIGINT AS n_late,
       CAST(COUNT(*) FILTER (WHERE lag > 604800) AS DOUBLE) / COUNT(*) AS late_share,
       MAX(lag) / 86400.0 AS max_lag_days
FROM lagged GROUP BY month
"""

DROP_LAST_ROW_SQL = """
SELECT row_id, text, correct_sentiment FROM labeled_sample
WHERE row_id <> (SELECT MAX(row_id) FROM labeled_sample)
"""

LABEL_CONFLICTS_SQL = """
SELECT text, COUNT(*)::BIGINT AS n_rows,
       list_sort(list_distinct(list(correct_sentiment) FILTER (WHERE correct_sentiment IS NOT NULL))) AS labels,
       COUNT(DISTINCT correct_sentiment) > 1 AS conflict
FROM labeled_sample
WHERE row_id <> (SELECT MAX(row_id) FROM labeled_sample) AND text IS NOT NULL
GROUP BY text HAVING COUNT(*) >= 2
"""

SCAN_RAW_POSTS_SQL = "SELECT post_id, author, created_utc, score, title, selftext, fetched_at FROM raw_posts"

SCAN_SEARCH_RESPONSES_SQL = """
SELECT response_id, CAST(i AS INTEGER) AS list_pos, query, after_utc, before_utc,
       data[i].id AS id, data[i].author AS author, data[i].created_utc AS created_utc,
       data[i].score AS score, data[i].title AS title, data[i].selftext AS selftext
FROM search_responses, range(1, COALESCE(len(data), 0) + 1) AS r(i)
"""

LOAD_LABELED_SAMPLE_SQL = "SELECT row_id, text, correct_sentiment FROM labeled_sample"

_ARCHIVE = """
WITH flat AS (
    SELECT lower(trim(query)) AS query, u.p.id AS id, u.p.author AS author, u.p.created_utc AS created_utc,
           u.p.score AS score, u.p.title AS title, u.p.selftext AS selftext
    FROM search_responses, unnest(data) AS u(p)
)
"""

TOP_PER_DAY_SQL = _ARCHIVE + """
SELECT query, day, rank::INTEGER AS rank, id, score, created_utc FROM (
    SELECT *, CAST(to_timestamp(created_utc) AT TIME ZONE 'UTC' AS DATE) AS day,
           row_number() OVER (PARTITION BY query, CAST(to_timestamp(created_utc) AT TIME ZONE 'UTC' AS DATE)
                              ORDER BY score DESC, created_utc ASC, id ASC, author ASC NULLS FIRST,
                                       title ASC NULLS FIRST, selftext ASC NULLS FIRST) AS rank
    FROM (SELECT DISTINCT * FROM flat)
) WHERE rank <= 100
"""

SORT_POSTS_SQL = _ARCHIVE + """
SELECT row_number() OVER (ORDER BY score DESC, created_utc ASC, id ASC, author ASC NULLS FIRST,
                          title ASC NULLS FIRST, selftext ASC NULLS FIRST)::BIGINT AS pos,
       id, author, created_utc, score
FROM (SELECT DISTINCT id, author, created_utc, score, title, selftext FROM flat)
"""

BACKFILL_GAP_DAYS_SQL = """
WITH q AS (SELECT DISTINCT lower(trim(query)) AS query FROM watchlist WHERE query IS NOT NULL),
d AS (SELECT CAST(unnest(generate_series(DATE '2024-06-01', DATE '2024-09-29', INTERVAL 1 DAY)) AS DATE) AS day),
covered AS (
    SELECT DISTINCT lower(trim(query)) AS query,
           CAST(to_timestamp(after_utc + 43200) AT TIME ZONE 'UTC' AS DATE) AS day
    FROM search_responses WHERE data IS NOT NULL
)
SELECT q.query, d.day FROM q, d
WHERE NOT EXISTS (SELECT 1 FROM covered c WHERE c.query = q.query AND c.day = d.day)
"""

WATCHLIST_NAME_CONFLICTS_SQL = """
SELECT 'candidate' AS field, lower(trim(candidate)) AS normalized,
       list_sort(list_distinct(list(candidate))) AS variants, COUNT(*)::BIGINT AS n_rows
FROM watchlist WHERE candidate IS NOT NULL GROUP BY 2 HAVING COUNT(DISTINCT candidate) > 1
UNION ALL
SELECT 'query', lower(trim(query)), list_sort(list_distinct(list(query))), COUNT(*)::BIGINT
FROM watchlist WHERE query IS NOT NULL GROUP BY 2
HAVING COUNT(DISTINCT query) > 1 OR COUNT(*) > 1
"""

AUTHOR_CONCENTRATION_DAILY_SQL = f"""
WITH a AS (
    SELECT candidate, {_UTC_DATE} AS date, user_id, COALESCE(SUM(votes), 0)::BIGINT AS v
    FROM posts WHERE candidate IS NOT NULL AND "timestamp" IS NOT NULL AND user_id IS NOT NULL
    GROUP BY ALL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY candidate, date ORDER BY v DESC, user_id ASC) AS rn,
           SUM(v) OVER (PARTITION BY candidate, date) AS total,
           COUNT(*) OVER (PARTITION BY candidate, date) AS n
    FROM a
)
SELECT candidate, date, total::BIGINT AS votes, n::BIGINT AS n_authors, user_id AS top_author,
       v AS top_author_votes,
       CASE WHEN total = 0 THEN NULL ELSE CAST(v AS DOUBLE) / total END AS top_author_share
FROM r WHERE rn = 1
"""
