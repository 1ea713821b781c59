"""Ingest jobs: from landed posts or archive responses to stored, scored rows.

Work order matters for cost: posts are matched, capped, keyed and reduced to
one row per key, and rows whose key is already stored are dropped, before any
text is scored, because scores depend only on the text and scoring is the
heaviest step.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancewatch import schemas
from stancewatch.functions.text import backfill_text, live_text, normalized
from stancewatch.functions.time import SECONDS_PER_DAY, utc_date_of_epoch
from stancewatch.operators.common import keep_first, stored_matches
from stancewatch.operators.posts import filter_min_score, filter_time_range, project_posts, tag_candidate
from stancewatch.operators.scoring import with_scores
from stancewatch.operators.search import (
    BACKFILL_CAP,
    LIVE_CAP,
    distinct_archive_posts,
    landing_texts,
    latest_matches,
)
from stancewatch.session import checkpoint_dir
from stancewatch.sources.store import PostStore, with_post_month
from stancewatch.sources.tables import flatten_responses


@dataclass(frozen=True)
class Lexicons:
    lexicon: DataFrame
    modifiers: DataFrame


# The backfill's default UTC day range, both ends included.
BACKFILL_START, BACKFILL_END = "2024-06-01", "2024-09-29"


@dataclass(frozen=True)
class BackfillRange:
    """A backfill of one watchlist query over UTC days ``start``..``end``
    (both included), keeping the ``k`` best-scored posts per day with a score
    above ``min_score``."""

    query: str
    candidate: str
    start: str = BACKFILL_START
    end: str = BACKFILL_END
    k: int = BACKFILL_CAP
    min_score: int = 1


def watchlist_entry(watchlist: DataFrame, query_rank: int = 0) -> tuple[str, str]:
    """(query, candidate) of one watchlist row, used as job parameters."""
    row = watchlist.where(F.col("query_rank") == query_rank).select("query", "candidate").first()
    if row is None:
        raise ValueError(f"no watchlist row with query_rank {query_rank}")
    return row["query"], row["candidate"]


def finish_batch(
    rows: DataFrame, lexicons: Lexicons, store: PostStore | None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """One row per key is assumed.  Drop stored keys, score, add the month; the
    columns named in ``keep`` stay too.

    The keyed batch is checkpointed (a reliable copy in the shared checkpoint
    folder) first: the store probe and scoring each read it twice, and
    without the cut every read would rerun the whole matching, capping and
    keying pipeline over the landed posts.  The batch is capped or a single
    micro-batch, so the copy is small next to its inputs.
    """
    checkpoint_dir(rows.sparkSession)
    rows = with_post_month(rows).checkpoint(eager=True)
    if store is not None:
        rows = store.new_rows(rows)
    scored = with_scores(rows, "pk", "text", lexicons.lexicon, lexicons.modifiers)
    return scored.select(*schemas.POST_COLUMNS, *keep)


def live_candidates(raw_posts: DataFrame, watchlist: DataFrame, n: int = LIVE_CAP) -> DataFrame:
    """Keyed live rows before the per-key choice: each post's latest landing
    with an author, paired with every watchlist row it matches, newest ``n``
    per watchlist row.

    The cap runs on the small columns, and texts are read back only for the
    capped rows (at most ``n`` per watchlist row)."""
    capped = keep_first(latest_matches(raw_posts, watchlist), ["query_rank"], [F.col("created_utc").desc(), F.col("post_id").asc()], n)
    bound = n * watchlist.count()
    rows = capped.join(landing_texts(raw_posts, capped, bound), ["post_id", "fetched_at"])
    rows = rows.withColumn("_query_rank", F.col("query_rank")).withColumn("_post_id", F.col("post_id"))
    return project_posts(rows, "author", "created_utc", F.col("candidate"), live_text(F.col("title"), F.col("selftext")))


def live_batch(raw_posts: DataFrame, watchlist: DataFrame, n: int = LIVE_CAP) -> DataFrame:
    """One unscored row per key: the lowest watchlist rank wins, then the
    smallest post id."""
    rows = keep_first(live_candidates(raw_posts, watchlist, n), ["pk"], [F.col("_query_rank"), F.col("_post_id")])
    return rows.drop("_query_rank", "_post_id")


def ingest_live(
    raw_posts: DataFrame,
    watchlist: DataFrame,
    lexicons: Lexicons,
    store: PostStore | None = None,
    n: int = LIVE_CAP,
) -> DataFrame:
    """Newest matching posts per watchlist query, composed, keyed, reduced to
    one row per key and scored; with ``store``, only keys not yet stored."""
    return finish_batch(live_batch(raw_posts, watchlist, n), lexicons, store)


def live_batch_against_store(
    raw_posts: DataFrame, watchlist: DataFrame, lexicons: Lexicons, store: PostStore, n: int = LIVE_CAP
) -> DataFrame:
    """Each key of a live batch, whether it is new or already stored, and the
    votes the store holds for it afterwards: stored votes always win."""
    checkpoint_dir(raw_posts.sparkSession)
    batch = live_batch(raw_posts, watchlist, n).select("pk", F.col("votes").alias("batch_votes")).checkpoint(eager=True)
    stored = stored_matches(store.read(), batch, ["pk"], null_safe=False).select(
        "pk", F.col("votes").alias("stored_votes"), F.lit(True).alias("_stored")
    )
    joined = batch.join(F.broadcast(stored), "pk", "left")
    return joined.select(
        "pk",
        F.when(F.col("_stored"), F.lit("stored")).otherwise(F.lit("new")).alias("status"),
        "batch_votes",
        "stored_votes",
        F.when(F.col("_stored"), F.col("stored_votes")).otherwise(F.col("batch_votes")).alias("result_votes"),
    )


def _daily_top(posts: DataFrame, r: BackfillRange, id_col: str, tie_on_text: bool = True) -> DataFrame:
    """Score floor, range and author filters, then the day's top ``k``.
    Archive ids can repeat with other contents, so their ties are broken on
    the content too; landed post ids are unique and need no text."""
    kept = filter_min_score(filter_time_range(posts.where(F.col("author").isNotNull()), r.start, r.end), r.min_score)
    kept = kept.withColumn("_day", utc_date_of_epoch(F.col("created_utc")))
    order = [
        F.col("score").desc(),
        F.col("created_utc").asc(),
        F.col(id_col).asc(),
    ]
    if tie_on_text:
        order += [F.col("author").asc(), F.col("title").asc_nulls_first(), F.col("selftext").asc_nulls_first()]
    return keep_first(kept, ["_day"], order, r.k).drop("_day")


def _project_backfill(top: DataFrame, r: BackfillRange, id_col: str) -> DataFrame:
    top = top.withColumn("_score", F.col("score")).withColumn("_created", F.col("created_utc")).withColumn(
        "_id", F.col(id_col)
    )
    keyed = project_posts(
        tag_candidate(top, r.candidate), "author", "created_utc", F.col("candidate"), backfill_text(F.col("title"), F.col("selftext"))
    )
    one = keep_first(keyed, ["pk"], [F.col("_score").desc(), F.col("_created").asc(), F.col("_id").asc()])
    return one.drop("_score", "_created", "_id")


def backfill_posts(responses: DataFrame, r: BackfillRange) -> DataFrame:
    """Distinct posts listed in the saved responses of the backfill's query
    (query compared lower-cased and trimmed)."""
    flat = flatten_responses(responses).where(normalized(F.col("query")) == normalized(F.lit(r.query)))
    return distinct_archive_posts(flat)


def backfill_batch(responses: DataFrame, r: BackfillRange) -> DataFrame:
    """One unscored row per key from the saved responses."""
    return backfill_rows(backfill_posts(responses, r), r)


def backfill_rows(posts: DataFrame, r: BackfillRange) -> DataFrame:
    """One unscored row per key from distinct archive posts of the query."""
    return _project_backfill(_daily_top(posts, r, "id"), r, "id")


def ingest_backfill(
    responses: DataFrame, r: BackfillRange, lexicons: Lexicons, store: PostStore | None = None
) -> DataFrame:
    """Each day's top posts of one query from saved archive responses,
    cleaned of removal markers, keyed (highest score wins a shared key),
    scored; with ``store``, only keys not yet stored."""
    return finish_batch(backfill_batch(responses, r), lexicons, store)


def landed_backfill_batch(raw_posts: DataFrame, watchlist_row: DataFrame, r: BackfillRange) -> DataFrame:
    """The backfill's rows built from landed posts instead of responses:
    latest landing per post, matching the watchlist row, the day's top ``k``;
    texts are read back for the kept rows only."""
    first, last = (calendar.timegm(dt.date.fromisoformat(day).timetuple()) for day in (r.start, r.end))
    raw_posts = raw_posts.where(F.col("created_utc").between(first, last + SECONDS_PER_DAY - 1))
    matching = latest_matches(raw_posts, watchlist_row).drop("query_rank", "candidate", "query")
    top = _daily_top(matching, r, "post_id", tie_on_text=False)
    days = (dt.date.fromisoformat(r.end) - dt.date.fromisoformat(r.start)).days + 1
    top = top.join(landing_texts(raw_posts, top, r.k * days), ["post_id", "fetched_at"])
    return _project_backfill(top, r, "post_id")


def backfill_from_landed_posts(
    raw_posts: DataFrame,
    watchlist_row: DataFrame,
    r: BackfillRange,
    lexicons: Lexicons,
    store: PostStore | None = None,
) -> DataFrame:
    return finish_batch(landed_backfill_batch(raw_posts, watchlist_row, r), lexicons, store)
