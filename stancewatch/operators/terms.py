"""Words that set a candidate's approving posts apart from the disapproving ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancewatch.functions.text import tokens
from stancewatch.operators.approval import objective_posts
from stancewatch.operators.common import keep_first
from stancewatch.session import small_lookup

TERMS = 20


def stance_terms(posts: DataFrame, n: int = TERMS) -> DataFrame:
    """The ``n`` terms per candidate and side that lean most towards that side.

    Over the posts that approval counts, ``lean`` is the logarithm of how much more
    often a term occurs in approving posts than in disapproving ones, with half a post
    added to each so that rare terms don't lean without end.  A term counts once per
    post.  Counts are summed on each task before the shuffle, so a dominant candidate
    sends one row per term and task."""
    counted = objective_posts(posts).where(F.col("candidate").isNotNull() & F.col("text").isNotNull())
    approves = F.count(F.when(F.col("polarity") > 0, 1))
    disapproves = F.count(F.when(F.col("polarity") < 0, 1))
    totals = small_lookup(counted.groupBy("candidate").agg(approves.alias("approving"), disapproves.alias("disapproving")))
    terms = (
        counted.select("candidate", "polarity", F.explode(F.array_distinct(tokens(F.col("text")))).alias("term"))
        .groupBy("candidate", "term")
        .agg(approves.alias("n_approve"), disapproves.alias("n_disapprove"))
        .join(totals, "candidate")
    )
    share = [
        (F.col(n_posts) + 0.5) / (F.col(total) + 1) for n_posts, total in (("n_approve", "approving"), ("n_disapprove", "disapproving"))
    ]
    leaning = terms.withColumn("lean", F.round(F.log(share[0] / share[1]), 6)).where("lean <> 0")
    leaning = leaning.withColumn("side", F.when(F.col("lean") > 0, "approve").otherwise("disapprove"))
    ranked = keep_first(leaning, ["candidate", "side"], [F.abs("lean").desc(), F.col("term")], n, rank_col="rank")
    return ranked.select("candidate", "side", F.col("rank").cast("int"), "term", "n_approve", "n_disapprove", "lean")
