"""What stored votes, which never change, leave out: the votes of later landings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancewatch.operators.approval import approval_change
from stancewatch.plans.ingest import Lexicons, finish_batch
from stancewatch.session import broadcast_if_small
from stancewatch.sources.store import PostStore
from stancewatch.streaming.feeds import stream_batch_rows


def with_latest_votes(rows: DataFrame, raw_posts: DataFrame) -> DataFrame:
    """Stored rows that know their post (``_post_id``) with the votes of the post's
    newest landing, whatever else that landing holds."""
    stored = broadcast_if_small(rows.select(F.col("_post_id").alias("post_id")).distinct())
    landings = raw_posts.select("post_id", "fetched_at", "score").join(stored, "post_id", "left_semi")
    newest = landings.groupBy(F.col("post_id").alias("_post_id")).agg(F.max_by("score", "fetched_at").alias("votes"))
    return rows.drop("votes").join(newest, "_post_id")


def approval_latest_votes(raw_posts: DataFrame, watchlist: DataFrame, lexicons: Lexicons, store: PostStore) -> DataFrame:
    """Monthly approval over the posts that the feed adds to ``store``, once with the
    votes of the landing that is stored and once with the latest ones.  Nothing is
    written; posts already stored take no part."""
    batch = stream_batch_rows(raw_posts, watchlist, keep=("_post_id",))
    first = finish_batch(batch, lexicons, store, keep=("_post_id",)).checkpoint(eager=True)
    return approval_change(first, with_latest_votes(first, raw_posts))
