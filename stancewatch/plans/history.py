"""The live ingest as its schedule would have run it over a landed feed.

A run knows the landings up to its own time and takes the newest posts of every
watchlist row.  Running thousands of them one after another would read the feed as
often.  Instead, every post is looked at once, at the first run that can see it:
posts never leave the search, so newer ones only push it further down, and a post
that is not among the newest then never will be.  The same goes for a post whose
author changed, since only that gives it another key.

Each run can add at most ``n`` posts to a watchlist row's newest, whatever the feed
holds, so what remains to be gone through in order of time is bounded by the number
of runs.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stancewatch import schemas
from stancewatch.functions.keys import post_key
from stancewatch.functions.text import live_text
from stancewatch.functions.time import epoch_to_timestamp
from stancewatch.operators.common import keep_first
from stancewatch.operators.posts import project_posts
from stancewatch.operators.search import LIVE_CAP, landing_texts, matching_landings
from stancewatch.plans.ingest import Lexicons, finish_batch
from stancewatch.plans.refresh import publish_store_summary
from stancewatch.session import checkpoint_dir
from stancewatch.sources.serving import ServingTable
from stancewatch.sources.store import PostStore

# Runs take place every three hours from midnight, UTC.
RUN_MICROS = 3 * 3_600 * 1_000_000


def first_run(landed: Column) -> Column:
    """The first run at or after a landing, in microseconds."""
    last = F.unix_micros(landed) + (RUN_MICROS - 1)
    return last - last % RUN_MICROS


def appearances(raw_posts: DataFrame, watchlist: DataFrame) -> DataFrame:
    """The runs at which a watchlist row first sees a post (``is_new``), or sees it
    under another author, each with the landing that is then the post's latest."""
    landing = F.struct("author", "created_utc", "score", "fetched_at")
    landings = raw_posts.where(F.col("author").isNotNull()).groupBy("post_id", first_run(F.col("fetched_at")).alias("run"))
    history = Window.partitionBy("post_id").orderBy("run")
    latest = (
        landings.agg(F.max_by(landing, "fetched_at").alias("landing"))
        .select("post_id", "run", "landing.*")
        .withColumn("next_run", F.lead("run").over(history))
        .withColumn("last_author", F.lag("author").over(history))
    )
    matches = (
        matching_landings(raw_posts, watchlist)
        .groupBy("post_id", "query_rank", "candidate")
        .agg(F.min(first_run(F.col("fetched_at"))).alias("matched"))
    )
    seen = latest.join(matches, "post_id").withColumn("seen", F.greatest("run", "matched"))
    seen = seen.where(F.col("next_run").isNull() | (F.col("seen") < F.col("next_run")))
    seen = seen.withColumn("is_new", F.col("last_author").isNull() | (F.col("run") <= F.col("matched")))
    return seen.where(F.col("is_new") | (F.col("author") != F.col("last_author"))).drop("run", "next_run", "last_author", "matched")


def _among_newest(n: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        """Go through one watchlist row's runs in order, keeping its ``n`` newest."""
        newest, chosen = [], []
        for _, run in rows.groupby("seen", sort=True):
            places = list(zip(-run["created_utc"], run["post_id"]))
            newest = sorted(newest + [place for place, new in zip(places, run["is_new"]) if new])[:n]
            chosen.append(run[[place <= newest[-1] for place in places]])
        return pd.concat(chosen)[["query_rank", "post_id", "seen"]]

    return choose


def stored_by_run(raw_posts: DataFrame, watchlist: DataFrame, n: int = LIVE_CAP) -> DataFrame:
    """One row per key that any run takes: the post that the first such run gives it
    (the lowest watchlist rank, then the smallest post id), with that run's time in
    ``_run_at``.

    A post's creation time is taken to be the same in all its landings."""
    checkpoint_dir(raw_posts.sparkSession)
    order = [F.col("created_utc").desc(), F.col("post_id").asc()]
    seen = keep_first(appearances(raw_posts, watchlist), ["query_rank", "seen", "is_new"], order, n).checkpoint(eager=True)
    taken = (
        seen.select("query_rank", "post_id", "created_utc", "seen", "is_new")
        .groupBy("query_rank")
        .applyInPandas(_among_newest(n), "query_rank long, post_id long, seen long")
    )
    key = post_key(F.col("author"), epoch_to_timestamp(F.col("created_utc")), F.col("candidate"))
    rows = seen.join(taken, ["query_rank", "post_id", "seen"]).withColumn("key", key)
    rows = keep_first(rows, ["key"], [F.col("seen"), F.col("query_rank"), F.col("post_id")]).checkpoint(eager=True)
    texts = landing_texts(raw_posts, rows, rows.count())
    rows = rows.join(texts, ["post_id", "fetched_at"]).withColumn("_run_at", F.timestamp_micros("seen"))
    return project_posts(rows, "author", "created_utc", F.col("candidate"), live_text(F.col("title"), F.col("selftext")))


def live_run_history(
    raw_posts: DataFrame,
    watchlist: DataFrame,
    lexicons: Lexicons,
    store: PostStore,
    serving: ServingTable | None = None,
    n: int = LIVE_CAP,
) -> DataFrame:
    """Append what all runs of the schedule would have appended to ``store``, publish
    the summary of the final store, and return the rows with ``run_at``, the time of
    the run that stores them.  Another run over the same feed appends nothing."""
    rows = finish_batch(stored_by_run(raw_posts, watchlist, n), lexicons, store, keep=("_run_at",)).checkpoint(eager=True)
    store.append(rows)
    if serving is not None:
        publish_store_summary(store, serving)
        serving.record_success()
    return rows.select(*schemas.POST_COLUMNS, F.col("_run_at").alias("run_at"))
