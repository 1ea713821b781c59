"""Landed-post preparation and checks: texts, keys, quarantine, landing
statistics and store rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stancewatch.functions.keys import post_key
from stancewatch.functions.text import backfill_text, live_text
from stancewatch.functions.time import (
    SECONDS_PER_DAY,
    epoch_to_timestamp,
    format_key_time,
    month_start,
    utc_date,
    utc_date_of_epoch,
)
from stancewatch.operators.search import latest_matches

LATE_AFTER_SECONDS = 7 * SECONDS_PER_DAY


def compose_texts(raw_posts: DataFrame) -> DataFrame:
    """The stored text of each landing under the live rule (body kept when
    longer than one character) and the backfill rule (markers deleted, body
    kept when anything remains).  Landings equal in post id and time are
    copies, so each such pair appears once."""
    landings = raw_posts.dropDuplicates(["post_id", "fetched_at"])
    return landings.select(
        "post_id",
        "fetched_at",
        live_text(F.col("title"), F.col("selftext")).alias("live_text"),
        backfill_text(F.col("title"), F.col("selftext")).alias("backfill_text"),
    )


def validate_raw_posts(raw_posts: DataFrame) -> DataFrame:
    """Landed rows that cannot be keyed, with the first failing reason;
    repeated rows are kept.  The '[deleted]' author is a valid name."""
    reason = (
        F.when(F.col("author").isNull(), F.lit("null_author"))
        .when(F.col("created_utc").isNull(), F.lit("null_created"))
        .when(F.col("title").isNull(), F.lit("null_title"))
    )
    return raw_posts.select("post_id", "fetched_at", reason.alias("reason")).where(F.col("reason").isNotNull())


def keyed_matches(raw_posts: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Matching posts, as their latest landing with an author has them, with
    the store key each would get per matched watchlist row."""
    return latest_matches(raw_posts, watchlist).withColumn(
        "pk", post_key(F.col("author"), epoch_to_timestamp(F.col("created_utc")), F.col("candidate"))
    )


def post_keys(raw_posts: DataFrame, watchlist: DataFrame) -> DataFrame:
    """The store key of each matching post per candidate, and how many
    distinct posts share it (same author, second and candidate)."""
    keyed = keyed_matches(raw_posts, watchlist).select("pk", "post_id").distinct()
    per_key = Window.partitionBy("pk")
    return keyed.withColumn("n_posts", F.count(F.lit(1)).over(per_key)).withColumn(
        "collides", F.col("n_posts") > 1
    )


def duplicate_landings(raw_posts: DataFrame) -> DataFrame:
    """Per UTC landing day: rows landed, exact copies (rows beyond the first
    of identical rows) and re-fetches (distinct rows of a post already landed
    at an earlier time, on any day).

    Landed rows equal in post id and landing time are copies of each other,
    so distinct rows are distinct (post_id, fetched_at) pairs and the scan
    reads those two columns only; texts never reach the shuffle."""
    distinct_rows = raw_posts.groupBy("post_id", "fetched_at").agg(F.count(F.lit(1)).alias("n"))
    first_fetch = F.min("fetched_at").over(Window.partitionBy("post_id"))
    flagged = distinct_rows.withColumn("refetch", F.col("fetched_at") > first_fetch)
    return flagged.groupBy(utc_date(F.col("fetched_at")).alias("day")).agg(
        F.sum("n").alias("landings"),
        F.sum(F.col("n") - 1).alias("exact_copies"),
        F.count(F.when(F.col("refetch"), F.lit(1))).alias("refetches"),
    )


def late_arrivals(raw_posts: DataFrame) -> DataFrame:
    """How late posts first land, per month of creation: posts, posts landing
    more than 7 days after creation, their share and the largest lag in days."""
    first = raw_posts.groupBy("post_id").agg(
        F.min("fetched_at").alias("fetched_at"),
        F.min_by("created_utc", "fetched_at").alias("created_utc"),
    )
    lag = F.unix_micros("fetched_at") / F.lit(1_000_000.0) - F.col("created_utc")
    rows = first.select(month_start(utc_date_of_epoch(F.col("created_utc"))).alias("month"), lag.alias("lag"))
    return (
        rows.groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("n_posts"),
            F.count(F.when(F.col("lag") > LATE_AFTER_SECONDS, F.lit(1))).alias("n_late"),
            (F.max("lag") / F.lit(float(SECONDS_PER_DAY))).alias("max_lag_days"),
        )
        .select(
            "month",
            "n_posts",
            "n_late",
            (F.col("n_late") / F.col("n_posts")).alias("late_share"),
            "max_lag_days",
        )
    )


def store_integrity_check(posts: DataFrame) -> DataFrame:
    """One row per stored post and broken rule: key not built from its parts,
    partition month not the timestamp's month, scores out of range or null."""
    expected_pk = F.concat(
        F.col("user_id"), F.lit("_"), format_key_time(F.col("timestamp")), F.lit("_"), F.col("candidate")
    )
    rules = [
        ("pk_mismatch", ~F.coalesce(F.col("pk") == expected_pk, F.lit(False))),
        (
            "month_mismatch",
            ~F.coalesce(F.col("post_month") == month_start(utc_date(F.col("timestamp"))), F.lit(False)),
        ),
        ("polarity_range", ~F.coalesce(F.col("polarity").between(-1.0, 1.0), F.lit(False))),
        ("subjectivity_range", ~F.coalesce(F.col("subjectivity").between(0.0, 1.0), F.lit(False))),
    ]
    broken = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]),
        lambda r: r.isNotNull(),
    )
    return posts.select("pk", F.explode(broken).alias("rule"))


def project_posts(df: DataFrame, author: str, created: str, candidate: Column, text: Column) -> DataFrame:
    """Landed rows in the store's shape: key, ``user_id`` (author),
    ``timestamp`` (creation time), composed ``text``, ``votes`` (score) and
    ``candidate``; columns whose names start with ``_`` ride along for
    later tie-breaks."""
    ts = epoch_to_timestamp(F.col(created))
    return df.select(
        post_key(F.col(author), ts, candidate).alias("pk"),
        F.col(author).alias("user_id"),
        ts.alias("timestamp"),
        text.alias("text"),
        F.col("score").alias("votes"),
        candidate.alias("candidate"),
        *[c for c in df.columns if c.startswith("_")],
    )


def tag_candidate(df: DataFrame, name: str) -> DataFrame:
    """Labels every row of a single-query result with its candidate."""
    return df.withColumn("candidate", F.lit(name))


def filter_time_range(df: DataFrame, start: str, end: str, created: str = "created_utc") -> DataFrame:
    """Posts created from ``start`` through the whole UTC day ``end``."""
    day = utc_date_of_epoch(F.col(created))
    return df.where((day >= F.to_date(F.lit(start))) & (day <= F.to_date(F.lit(end))))


def filter_min_score(df: DataFrame, above: int = 1) -> DataFrame:
    """Posts scored strictly above ``above``."""
    return df.where(F.col("score") > above)


def union_batches(*dfs: DataFrame) -> DataFrame:
    """Concatenates result batches by column name, keeping duplicates."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out
