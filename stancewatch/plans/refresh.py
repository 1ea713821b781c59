"""The recurring run: ingest the live batch, then republish the summary.

The summary is derived from a maintained table of per-day sums (both stance
groups' counts, votes and exact weights per candidate and day).  After a
batch, only the months that batch's posts fall in are recomputed from the
store, whose month partitions are read through a semi join on
``post_month``; the other months keep their stored sums.  Recomputing (not
adding) makes a replayed batch harmless, late posts revise exactly their own
months, and publishing costs the touched months plus a pass over the small
per-day table instead of a scan of the whole store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancewatch.operators.approval import build_summary, day_sums, summary_from_day_sums
from stancewatch.functions.time import month_start, utc_date
from stancewatch.plans.ingest import Lexicons, finish_batch, live_batch
from stancewatch.session import broadcast_if_small, checkpoint_dir
from stancewatch.sources.serving import ServingTable, VersionedTable
from stancewatch.sources.store import PostStore


def publish_store_summary(store: PostStore, serving: ServingTable) -> DataFrame:
    """Recompute the summary over the whole store and replace the serving
    table with it (refused when a key repeats)."""
    return serving.publish(build_summary(store.read()))


def refresh_day_sums(store: PostStore, sums: VersionedTable, touched_months: DataFrame | None) -> DataFrame:
    """Bring the per-day sums up to date with the store and return them.

    ``touched_months`` (a ``post_month`` column) names the months whose posts
    may have changed; None, or no earlier version, recomputes everything."""
    posts = store.read()
    if touched_months is None or sums.current_version() is None:
        return sums.write(day_sums(posts))
    months = broadcast_if_small(touched_months.select("post_month").distinct())
    # By the month of the post's own time: a stored month may be missing or wrong.
    own_month = posts.withColumn("post_month", month_start(utc_date(F.col("timestamp"))))
    fresh = day_sums(own_month.join(months, "post_month", "left_semi"))
    kept = (
        sums.read()
        .withColumn("post_month", month_start(F.col("date")))
        .join(months, "post_month", "left_anti")
        .drop("post_month")
    )
    return sums.write(kept.unionByName(fresh))


def publish_incrementally(
    store: PostStore, sums: VersionedTable, serving: ServingTable, touched_months: DataFrame | None
) -> DataFrame:
    """Refresh the per-day sums for the touched months and republish."""
    return serving.publish(summary_from_day_sums(refresh_day_sums(store, sums, touched_months)))


def recurring_refresh(
    raw_posts: DataFrame,
    watchlist: DataFrame,
    lexicons: Lexicons,
    store: PostStore,
    serving: ServingTable,
    sums: VersionedTable | None = None,
) -> DataFrame:
    """Append the live batch's new keys to the store, publish the summary of
    the updated store and record the run.  Rerunning on the same input
    appends nothing and publishes the same rows.  With ``sums``, only the
    months the batch touches are recomputed."""
    checkpoint_dir(store.spark)
    batch = live_batch(raw_posts, watchlist).checkpoint(eager=True)
    store.append(finish_batch(batch, lexicons, store))
    if sums is None:
        served = publish_store_summary(store, serving)
    else:
        # Months of the whole keyed batch, stored before or not: a rerun
        # after a failure between the append and the publish still
        # recomputes them.
        months = batch.select(month_start(utc_date(F.col("timestamp"))).alias("post_month"))
        served = publish_incrementally(store, sums, serving, months)
    serving.record_success()
    return served
