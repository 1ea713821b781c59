"""Keyword search over landed posts and archive responses.

Posts are found by their own tokens: a watchlist query matches a post when
every one of the query's terms is a whole token of the post's title or body,
ignoring case.  Matching is an equi-join of the posts' distinct tokens with the
(small, broadcast) table of watchlist terms, followed by a count of the terms
found per post and query, so it scales with the number of posts and stays an
equi-join however long the watchlist grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancewatch.functions.text import normalized, tokens
from stancewatch.functions.time import utc_date_of_epoch
from stancewatch.operators.common import distinct_in_order, keep_first
from stancewatch.session import BROADCAST_BYTES, broadcast_if_small

LIVE_CAP = 250
BACKFILL_CAP = 100


def watchlist_terms(watchlist: DataFrame) -> DataFrame:
    """One row per watchlist row and distinct term, with the row's term count.

    Null and term-less queries have no rows, so they match nothing.
    """
    with_terms = watchlist if "terms" in watchlist.columns else watchlist.withColumn("terms", tokens(F.col("query")))
    distinct_terms = F.array_distinct(F.col("terms"))
    return with_terms.where(F.size(distinct_terms) > 0).select(
        "query_rank",
        "candidate",
        "query",
        F.size(distinct_terms).alias("n_terms"),
        F.explode(distinct_terms).alias("term"),
    )


def matching_landings(raw_posts: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Pairs of landing and watchlist row where that landing's title and body
    hold all the query's terms: post_id, fetched_at, query_rank, candidate and
    query.  Terms are looked up on the scan, so only hits are shuffled."""
    text = F.concat_ws(" ", F.col("title"), F.col("selftext"))
    terms = broadcast_if_small(watchlist_terms(watchlist))
    held = raw_posts.select("post_id", "fetched_at", F.explode(F.array_distinct(tokens(text))).alias("term"))
    found = (
        held.join(terms, "term")
        .groupBy("post_id", "fetched_at", "query_rank", "candidate", "query", "n_terms")
        .agg(F.countDistinct("term").alias("found"))
    )
    return found.where(F.col("found") == F.col("n_terms")).drop("found", "n_terms")


def match_keywords(raw_posts: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Pairs of post and watchlist row where one of the post's landings holds
    all the query's terms; one row per distinct (post_id, query_rank).
    Repeated watchlist rows give separate rows."""
    return matching_landings(raw_posts, watchlist).select("post_id", "query_rank", "candidate", "query").distinct()


def landing_texts(raw_posts: DataFrame, landings: DataFrame, max_rows: int) -> DataFrame:
    """Title and body of the given (post_id, fetched_at) landings, read from
    the landed rows; copies of a landing are identical, so one is kept.

    ``max_rows`` is a bound on ``landings`` known from how it was built (a
    cap per group times the number of groups), so the broadcast decision
    needs no extra pass over the pipeline that produced it."""
    keys = landings.select("post_id", "fetched_at").distinct()
    # Two numbers a row, with room for the row itself.
    if max_rows * 64 <= BROADCAST_BYTES:
        keys = F.broadcast(keys)
    picked = raw_posts.join(keys, ["post_id", "fetched_at"], "left_semi")
    return picked.select("post_id", "fetched_at", "title", "selftext").dropDuplicates(["post_id", "fetched_at"])


def latest_landing(raw_posts: DataFrame) -> DataFrame:
    """Each post's latest landing among those with an author; rows without an
    author cannot be keyed and are ignored."""
    keyed = raw_posts.where(F.col("author").isNotNull())
    return keep_first(keyed, ["post_id"], [F.col("fetched_at").desc()])


def latest_matches(raw_posts: DataFrame, watchlist: DataFrame) -> DataFrame:
    """The pairs of :func:`match_keywords` with author, created_utc, score and
    fetched_at of the post's latest landing that has an author.  Texts take part
    in matching only and are not shuffled."""
    latest = latest_landing(raw_posts.select("post_id", "author", "created_utc", "score", "fetched_at"))
    return match_keywords(raw_posts, watchlist).join(latest, "post_id")


def first_landing(raw_posts: DataFrame) -> DataFrame:
    """Each post's first landing (copies at that time are identical)."""
    return keep_first(raw_posts, ["post_id"], [F.col("fetched_at").asc()])


def latest_per_query(raw_posts: DataFrame, watchlist: DataFrame, n: int = LIVE_CAP) -> DataFrame:
    """The newest ``n`` matching posts per watchlist row, newest first, as the
    live search returns them; ties on time go to the smaller post id."""
    ranked = keep_first(
        latest_matches(raw_posts, watchlist),
        ["query_rank"],
        [F.col("created_utc").desc(), F.col("post_id").asc()],
        n,
        rank_col="rank",
    )
    return ranked.select("query_rank", F.col("rank").cast("int"), "post_id", "created_utc", "score")


ARCHIVE_POST_FIELDS = ["id", "author", "created_utc", "score", "title", "selftext"]


def distinct_archive_posts(flat: DataFrame, with_query: bool = False) -> DataFrame:
    """Each distinct archive post once (optionally per normalized query)."""
    cols = ([normalized(F.col("query")).alias("query")] if with_query else []) + [F.col(c) for c in ARCHIVE_POST_FIELDS]
    return flat.select(*cols).distinct()


def _archive_order() -> list:
    return [
        F.col("score").desc(),
        F.col("created_utc").asc(),
        F.col("id").asc(),
        F.col("author").asc_nulls_first(),
        F.col("title").asc_nulls_first(),
        F.col("selftext").asc_nulls_first(),
    ]


def top_per_day(flat_responses: DataFrame, k: int = BACKFILL_CAP) -> DataFrame:
    """The ``k`` highest-scoring archive posts per query and UTC day, as the
    day-by-day backfill requests return them.  No score floor; a post id seen
    with two different contents competes twice."""
    posts = distinct_archive_posts(flat_responses, with_query=True).withColumn(
        "day", utc_date_of_epoch(F.col("created_utc"))
    )
    ranked = keep_first(posts, ["query", "day"], _archive_order(), k, rank_col="rank")
    return ranked.select("query", "day", F.col("rank").cast("int"), "id", "score", "created_utc")


def sort_posts(flat_responses: DataFrame) -> DataFrame:
    """A backfill's distinct posts in the order that decides which one keeps
    a shared key: score descending, then time, id and content ascending."""
    posts = flat_responses.select(*ARCHIVE_POST_FIELDS)
    return distinct_in_order(posts, _archive_order(), ["id", "author", "created_utc", "score"])
