"""Named SQL views over the store, so analysts can query approval by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stancewatch.operators import approval

VIEW_NAMES = (
    "daily_stance",
    "daily_shares",
    "daily_approval",
    "weekly_approval",
    "monthly_approval",
    "all_time_frames",
)


def register_views(posts: DataFrame) -> list[str]:
    """Replace the six approval views (and ``posts``) as temporary views of
    the session; returns their names."""
    posts.createOrReplaceTempView("posts")
    builders = {
        "daily_stance": approval.daily_stance,
        "daily_shares": approval.daily_shares,
        "daily_approval": approval.daily_approval,
        "weekly_approval": approval.weekly_approval,
        "monthly_approval": approval.monthly_approval,
        "all_time_frames": approval.all_time_frames,
    }
    for name in VIEW_NAMES:
        builders[name](posts).createOrReplaceTempView(name)
    return list(VIEW_NAMES)


def scan_view(spark: SparkSession, name: str) -> DataFrame:
    """Read a registered view (or any table) back by name."""
    return spark.table(name)
