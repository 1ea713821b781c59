"""Store and summary keys.

``concat`` is used on purpose: a null part makes the whole key null, which
``concat_ws`` would hide by skipping the part.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stancewatch.functions.time import format_date, format_key_time


def post_key(user: Column, ts: Column, candidate: Column) -> Column:
    """``author_yyyy-MM-dd HH:mm:ss_candidate``: one stored row per author,
    second and candidate."""
    return F.concat(user, F.lit("_"), format_key_time(ts), F.lit("_"), candidate)


def summary_key(candidate: Column, d: Column, opinion: Column, time_frame: Column) -> Column:
    """``candidate_yyyy-MM-dd_opinion_timeframe``; a null opinion reads 'None'."""
    return F.concat(
        candidate,
        F.lit("_"),
        format_date(d),
        F.lit("_"),
        F.coalesce(opinion, F.lit("None")),
        F.lit("_"),
        time_frame,
    )
