"""Vote-weighted approval per candidate by day, week and month.

The published figures are defined as a chain:

    posts -> daily_stance -> daily_shares -> daily_approval
          -> collapse_days -> weekly_approval / monthly_approval
          -> all_time_frames -> build_summary

Only objective, non-neutral posts count (polarity != 0, subjectivity < 0.5).
Approval weighs posts by their votes, and weekly and monthly figures are
ratios of sums over the surviving days, never means of daily ratios.

Plan shape.  The only pass over post rows is one aggregation per candidate
and day that carries both stance groups side by side (conditional sums, so
Spark runs the partial sums map-side and a hot candidate costs no more than
its share of the scan).  Totals, shares and the day's approval are then
columns of that row, so no window or join back is needed, and the three
grains of the summary come out of a single explode-and-group over the
per-day table: one scan of the posts and two exchanges in all, the second
over at most four rows per candidate and day.  Weighted votes are summed as
exact decimals and every share is rounded from exact integers (see
:mod:`stancewatch.functions.numeric`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stancewatch.functions.keys import summary_key
from stancewatch.functions.labels import APPROVES, DISAPPROVES, is_counted, stance, stance_sign
from stancewatch.functions.numeric import (
    WEIGHT_DECIMAL,
    exact_polarity,
    round_half_up,
    rounded_ratio,
    weight_as_integer,
)
from stancewatch.functions.time import month_start, utc_date, week_start

DAILY, WEEKLY, MONTHLY = "Daily", "Weekly", "Monthly"

DAILY_COLUMNS = [
    "candidate",
    "date",
    "opinion",
    "votes",
    "votes_opinion",
    "weighted_votes_opinion",
    "total_votes",
    "total_weighted_votes",
    "votes_opinion_pct",
    "weighted_votes_opinion_pct",
]
FRAME_COLUMNS = DAILY_COLUMNS + ["time_frame"]
# Stored per-day weights: exact, and wide enough for any realistic day.
# Standard errors in 95 % of a normal distribution, to each side.
NORMAL_95 = 1.96
LEAST_ERROR = 0.000001

DAY_WEIGHT = WEIGHT_DECIMAL


def objective_posts(posts: DataFrame, below: float = 0.5) -> DataFrame:
    """Posts the approval figures count: non-zero polarity, subjectivity
    strictly under ``below``; a null score excludes the row."""
    return posts.where(is_counted(F.col("polarity"), F.col("subjectivity"), below))


def derive_stance(df: DataFrame) -> DataFrame:
    """Adds ``opinion``: approves when polarity is above 0, else disapproves."""
    return df.withColumn("opinion", stance(F.col("polarity")))


def weight_votes(df: DataFrame) -> DataFrame:
    """Adds ``votes_opinion`` (votes signed by stance) and the exact decimal
    ``weight`` (votes times polarity)."""
    return df.withColumn("votes_opinion", stance_sign(F.col("polarity")) * F.col("votes")).withColumn(
        "weight", F.col("votes") * exact_polarity(F.col("polarity"))
    )


def filter_positive_votes(df: DataFrame) -> DataFrame:
    """Keeps stance groups whose summed votes are above zero."""
    return df.where(F.col("votes") > 0)


def daily_stance(posts: DataFrame) -> DataFrame:
    """Votes, signed votes and polarity-weighted votes per candidate, day and
    stance.  Candidate text is kept exactly; a null candidate or day is its
    own group.  Null votes add nothing; negative votes count as they are."""
    rows = weight_votes(derive_stance(objective_posts(posts))).withColumn("date", utc_date(F.col("timestamp")))
    return rows.groupBy("candidate", "date", "opinion").agg(
        F.sum("votes").alias("votes"),
        F.sum("votes_opinion").alias("votes_opinion"),
        F.sum("weight").cast("double").alias("weighted_votes_opinion"),
    )


def _null_aware_sum(x: Column, y: Column) -> Column:
    # SUM over the day's two stance groups: nulls are skipped, all-null is null.
    return F.when(x.isNull() & y.isNull(), F.lit(None)).otherwise(
        F.coalesce(x, F.lit(0)) + F.coalesce(y, F.lit(0))
    )


def _clamp(c: Column) -> Column:
    # Negative shares count as 0 and a null stays null; greatest(x, 0) would
    # turn a null into 0.
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


DAY_SUM_COLUMNS = ["candidate", "date", "a_n", "a_votes", "a_weight", "d_n", "d_votes", "d_weight"]


def day_sums(posts: DataFrame) -> DataFrame:
    """Per candidate and UTC day, both stance groups' row counts, votes and
    exact weights, from the objective posts.  Every column is a sum, so the
    sums of two sets of posts add up to the sums of their union; this is the
    table incremental refreshes maintain.  Rows with a null candidate or day
    are dropped, as the published chain joins on both."""
    rows = objective_posts(posts).select(
        "candidate",
        utc_date(F.col("timestamp")).alias("date"),
        (F.col("polarity") > 0).alias("approving"),
        "votes",
        (F.col("votes") * exact_polarity(F.col("polarity"))).alias("weight"),
    )
    rows = rows.where(F.col("candidate").isNotNull() & F.col("date").isNotNull())
    a, d = F.col("approving"), ~F.col("approving")
    return rows.groupBy("candidate", "date").agg(
        F.count(F.when(a, F.lit(1))).alias("a_n"),
        F.sum(F.when(a, F.col("votes"))).alias("a_votes"),
        F.sum(F.when(a, F.col("weight"))).cast(DAY_WEIGHT).alias("a_weight"),
        F.count(F.when(d, F.lit(1))).alias("d_n"),
        F.sum(F.when(d, F.col("votes"))).alias("d_votes"),
        F.sum(F.when(d, F.col("weight"))).cast(DAY_WEIGHT).alias("d_weight"),
    )


def day_table(posts: DataFrame) -> DataFrame:
    """The per-day table of :func:`day_table_from_sums` over ``posts``."""
    return day_table_from_sums(day_sums(posts))


def day_table_from_sums(sums: DataFrame) -> DataFrame:
    """One row per candidate and day holding both stance groups side by side.

    Columns per side (``a`` approving, ``d`` disapproving): ``_n`` rows,
    ``_votes``, exact ``_weight``, signed shares ``_vpct`` / ``_wpct`` (null
    when the group is absent) and ``_kept`` (the group's votes are above 0).
    Day columns: ``total_votes``, ``total_weight`` (sum of the groups'
    absolute weights), the day's approval ``day_vpct`` / ``day_wpct`` (largest
    clamped share, nulls skipped) and ``approve_votes`` (votes of the kept
    approving group, else 0).
    """
    day = sums
    day = day.withColumn("total_votes", _null_aware_sum(F.col("a_votes"), F.col("d_votes"))).withColumn(
        "total_weight", _null_aware_sum(F.abs("a_weight"), F.abs("d_weight"))
    )
    total_w = weight_as_integer(F.col("total_weight"))
    for side, sign in (("a", 1), ("d", -1)):
        exists = F.col(f"{side}_n") > 0
        day = (
            day.withColumn(
                f"{side}_vpct",
                F.when(exists, rounded_ratio(F.col(f"{side}_votes") * F.lit(sign), F.col("total_votes"), 3)),
            )
            .withColumn(
                f"{side}_wpct",
                F.when(exists, rounded_ratio(weight_as_integer(F.col(f"{side}_weight")), total_w, 3)),
            )
            .withColumn(f"{side}_kept", exists & F.coalesce(F.col(f"{side}_votes") > 0, F.lit(False)))
        )
    # ``greatest`` skips nulls, so an all-null day stays null.
    return (
        day.withColumn("day_vpct", F.greatest(_clamp(F.col("a_vpct")), _clamp(F.col("d_vpct"))))
        .withColumn("day_wpct", F.greatest(_clamp(F.col("a_wpct")), _clamp(F.col("d_wpct"))))
        .withColumn("approve_votes", F.when(F.col("a_kept"), F.col("a_votes")).otherwise(F.lit(0).cast("long")))
    )


def _stance_row(side: str, opinion: str, sign: int, frame: bool) -> Column:
    """One stance group of a day-table row, shaped as an output row."""
    fields = []
    if frame:
        fields += [F.lit(DAILY).alias("time_frame")]
    fields += [
        F.col("date").alias("date"),
        F.lit(opinion).alias("opinion"),
        (F.col(f"{side}_n") > 0).alias("exists"),
        F.col(f"{side}_kept").alias("kept"),
        F.col(f"{side}_votes").alias("votes"),
        (F.col(f"{side}_votes") * F.lit(sign)).alias("votes_opinion"),
        round_half_up(F.col(f"{side}_weight"), 2).alias("weighted_votes_opinion"),
        F.col("total_votes").alias("total_votes"),
        round_half_up(F.col("total_weight"), 2).alias("total_weighted_votes"),
        F.col(f"{side}_vpct").alias("share_vpct"),
        F.col(f"{side}_wpct").alias("share_wpct"),
        F.col("day_vpct").alias("votes_opinion_pct"),
        F.col("day_wpct").alias("weighted_votes_opinion_pct"),
        F.lit(None).cast("long").alias("approve_votes"),
    ]
    return F.struct(*fields)


def _stance_rows(day: DataFrame) -> DataFrame:
    return day.select(
        "candidate",
        F.inline(F.array(_stance_row("a", APPROVES, 1, False), _stance_row("d", DISAPPROVES, -1, False))),
    )


def daily_totals(posts: DataFrame) -> DataFrame:
    """Total votes and total absolute weight (absolute per stance group, not
    per post, unrounded) per candidate and day."""
    return day_table(posts).select(
        "candidate", "date", "total_votes", F.col("total_weight").cast("double").alias("total_weighted_votes")
    )


def daily_shares(posts: DataFrame) -> DataFrame:
    """Each stance group's signed share of the day's votes and of its absolute
    weighted votes, to 3 places; weights shown to 2 places.  A zero divisor
    gives null, and negative votes can push a share past 1 or below -1."""
    return (
        _stance_rows(day_table(posts))
        .where("exists")
        .select(
            *DAILY_COLUMNS[:8],
            F.col("share_vpct").alias("votes_opinion_pct"),
            F.col("share_wpct").alias("weighted_votes_opinion_pct"),
        )
    )


def daily_approval(posts: DataFrame) -> DataFrame:
    """The day's approval carried on both stance rows, keeping only groups
    whose summed votes are above zero.  Dropped groups still count in the
    day's totals because the filter runs after the shares."""
    return filter_positive_votes(_stance_rows(day_table(posts)).where("exists")).select(*DAILY_COLUMNS)


def collapse_days_from(day: DataFrame) -> DataFrame:
    return day.where(F.col("a_kept") | F.col("d_kept")).select("candidate", "date", "approve_votes", "total_votes")


def collapse_days(posts: DataFrame) -> DataFrame:
    """One row per candidate and surviving day: approving votes (0 if the
    day has no approving row left) and the day's total, counted once."""
    return collapse_days_from(day_table(posts))


def _rollup(days: DataFrame, bucket: Column, name: str) -> DataFrame:
    return (
        days.groupBy("candidate", bucket.alias(name))
        .agg(F.sum("approve_votes").alias("approve_votes"), F.sum("total_votes").alias("total_votes"))
        .select(
            "candidate",
            name,
            rounded_ratio(F.col("approve_votes"), F.col("total_votes"), 3).alias("votes_opinion_pct"),
            "total_votes",
        )
    )


def weekly_approval(posts: DataFrame) -> DataFrame:
    """Approving votes over total votes per Sunday-started week, as a ratio
    of sums over the surviving days; a week may span two months."""
    return _rollup(collapse_days(posts), week_start(F.col("date")), "start_of_week")


def monthly_approval(posts: DataFrame) -> DataFrame:
    """Approving votes over total votes per calendar month, built from days."""
    return _rollup(collapse_days(posts), month_start(F.col("date")), "month_year")


def approval_margin(posts: DataFrame) -> DataFrame:
    """Monthly approval with its margin of error, from the spread of its days.

    Approval is a ratio of two sums over days, so its standard error comes from how
    far each day's approving votes are from that ratio of the day's votes.  ``low``
    and ``high`` span 95 %; a month of one day has no error to tell."""
    month = Window.partitionBy("candidate", "month_year")
    approval = F.try_divide(F.sum("approve_votes").over(month).cast("double"), F.sum("total_votes").over(month).cast("double"))
    days = collapse_days(posts).withColumn("month_year", month_start(F.col("date"))).withColumn("approval", approval)
    off = F.col("approve_votes") - F.col("approval") * F.col("total_votes")
    n = F.col("n_days")
    spread = F.sqrt(F.try_divide(n, n - 1) * F.col("squares"))
    error = F.try_divide(spread, F.abs("total").cast("double"))
    return (
        days.groupBy("candidate", "month_year")
        .agg(
            F.count("*").alias("n_days"),
            F.first("approval").alias("approval"),
            F.sum(off * off).alias("squares"),
            F.sum("total_votes").alias("total"),
        )
        # What is left of days that agree exactly is rounding.
        .withColumn("std_error", F.when(error < LEAST_ERROR, 0.0).otherwise(error))
        .select(
            "candidate",
            "month_year",
            "n_days",
            "approval",
            "std_error",
            (F.col("approval") - NORMAL_95 * F.col("std_error")).alias("low"),
            (F.col("approval") + NORMAL_95 * F.col("std_error")).alias("high"),
        )
    )


def all_time_frames(posts: DataFrame) -> DataFrame:
    """Daily, weekly and monthly approval stacked and tagged by time frame;
    columns a grain lacks are null, and in period rows ``votes`` holds the
    period's total.

    Built as one pipeline over the per-day table: every day emits its kept
    stance rows plus one contribution to its week and one to its month, and a
    single grouping finishes the periods.  Stacking three separate branches
    would scan the posts once per branch, because each branch prunes other
    columns and the scans stop being shared.
    """
    return frames_from_day_table(day_table(posts))


def frames_from_day_table(day: DataFrame) -> DataFrame:
    """The three stacked grains from a per-day table (see
    :func:`all_time_frames`)."""
    survives = F.col("a_kept") | F.col("d_kept")
    null_long = F.lit(None).cast("long")
    null_double = F.lit(None).cast("double")

    def period(frame: str, start: Column) -> Column:
        return F.struct(
            F.lit(frame).alias("time_frame"),
            start.alias("date"),
            F.lit(None).cast("string").alias("opinion"),
            F.lit(True).alias("exists"),
            survives.alias("kept"),
            F.col("total_votes").alias("votes"),
            null_long.alias("votes_opinion"),
            null_double.alias("weighted_votes_opinion"),
            null_long.alias("total_votes"),
            null_double.alias("total_weighted_votes"),
            null_double.alias("share_vpct"),
            null_double.alias("share_wpct"),
            null_double.alias("votes_opinion_pct"),
            null_double.alias("weighted_votes_opinion_pct"),
            F.col("approve_votes").alias("approve_votes"),
        )

    pieces = day.select(
        "candidate",
        F.inline(
            F.array(
                _stance_row("a", APPROVES, 1, True),
                _stance_row("d", DISAPPROVES, -1, True),
                period(WEEKLY, week_start(F.col("date"))),
                period(MONTHLY, month_start(F.col("date"))),
            )
        ),
    ).where("kept")
    # Daily keys are unique, so a daily group holds one row and max() returns
    # it unchanged; period groups sum their days.
    grouped = pieces.groupBy("time_frame", "candidate", "date", "opinion").agg(
        F.sum("votes").alias("votes"),
        F.max("votes_opinion").alias("votes_opinion"),
        F.max("weighted_votes_opinion").alias("weighted_votes_opinion"),
        F.max("total_votes").alias("total_votes"),
        F.max("total_weighted_votes").alias("total_weighted_votes"),
        F.max("votes_opinion_pct").alias("daily_pct"),
        F.max("weighted_votes_opinion_pct").alias("weighted_votes_opinion_pct"),
        F.sum("approve_votes").alias("approve_votes"),
    )
    pct = F.when(F.col("time_frame") == DAILY, F.col("daily_pct")).otherwise(
        rounded_ratio(F.col("approve_votes"), F.col("votes"), 3)
    )
    return grouped.withColumn("votes_opinion_pct", pct).select(*FRAME_COLUMNS)


def fill_summary_nulls(frames: DataFrame) -> DataFrame:
    """Null opinion becomes the text 'None'; other null numbers become 0."""
    return frames.fillna({"opinion": "None"}).fillna(0)


def summary_from_frames(frames: DataFrame) -> DataFrame:
    filled = fill_summary_nulls(frames)
    return filled.select(
        summary_key(F.col("candidate"), F.col("date"), F.col("opinion"), F.col("time_frame")).alias("pk"),
        *FRAME_COLUMNS,
    )


def build_summary(posts: DataFrame) -> DataFrame:
    """The published approval table: all three grains, keyed
    ``candidate_date_opinion_timeframe``, with nulls filled."""
    return summary_from_frames(all_time_frames(posts))


def summary_from_day_sums(sums: DataFrame) -> DataFrame:
    """The published table from maintained per-day sums."""
    return summary_from_frames(frames_from_day_table(day_table_from_sums(sums)))


def summary_revisions(old: DataFrame, new: DataFrame) -> DataFrame:
    """What differs between two versions of the summary: one row per key that only one
    side has, or whose values differ in any column; nulls are equal to nulls."""
    sides = [side.select("pk", F.struct(*FRAME_COLUMNS).alias(name)) for side, name in ((old, "old"), (new, "new"))]
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    either = F.coalesce("new", "old")
    return (
        sides[0]
        .join(sides[1], "pk", "full_outer")
        .where(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            "pk",
            change.alias("change"),
            *(either[name].alias(name) for name in ("candidate", "date", "time_frame")),
            *(
                F.col(f"{side}.{column}").alias(f"{side}_{name}")
                for column, name in (("votes", "votes"), ("votes_opinion_pct", "pct"))
                for side in ("old", "new")
            ),
        )
    )


def approval_change(first: DataFrame, latest: DataFrame) -> DataFrame:
    """Monthly approval over two versions of the same posts, next to each other."""
    sides = [
        monthly_approval(posts).select(
            "candidate", "month_year", F.col("total_votes").alias(f"{name}_votes"), F.col("votes_opinion_pct").alias(f"{name}_pct")
        )
        for posts, name in ((first, "first"), (latest, "latest"))
    ]
    return (
        sides[0]
        .join(sides[1], ["candidate", "month_year"], "full_outer")
        .select("candidate", "month_year", "first_votes", "latest_votes", "first_pct", "latest_pct")
        .withColumn("change", F.col("latest_pct") - F.col("first_pct"))
    )


def check_summary_keys(summary: DataFrame) -> DataFrame:
    """Keys that occur more than once; publishing must stop on any row."""
    return summary.groupBy("pk").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def summary_consistency_check(summary: DataFrame) -> DataFrame:
    """Per candidate: the daily totals (each day once), the weekly and the
    monthly sums of votes, and whether all three agree."""
    per_day = (
        summary.where(F.col("time_frame") == DAILY)
        .groupBy("candidate", "date")
        .agg(F.max("total_votes").alias("day_total"))
    )
    daily = per_day.groupBy("candidate").agg(F.sum("day_total").alias("daily_total"))
    periods = (
        summary.where(F.col("time_frame").isin(WEEKLY, MONTHLY))
        .groupBy("candidate")
        .agg(
            F.sum(F.when(F.col("time_frame") == WEEKLY, F.col("votes"))).alias("weekly_total"),
            F.sum(F.when(F.col("time_frame") == MONTHLY, F.col("votes"))).alias("monthly_total"),
        )
    )
    joined = daily.join(periods, "candidate", "full_outer")
    consistent = F.coalesce(
        (F.col("daily_total") == F.col("weekly_total")) & (F.col("weekly_total") == F.col("monthly_total")),
        F.lit(False),
    )
    return joined.select("candidate", "daily_total", "weekly_total", "monthly_total", consistent.alias("consistent"))


def approval_trend_7day(posts: DataFrame) -> DataFrame:
    """Trailing seven-day approval per candidate and surviving day; absent
    days add nothing.  The window runs over the per-day table (one row per
    candidate and day), never over post rows."""
    days = collapse_days(posts).withColumn("day_no", F.unix_date("date"))
    trailing = Window.partitionBy("candidate").orderBy("day_no").rangeBetween(-6, 0)
    return days.select(
        "candidate",
        "date",
        F.sum("approve_votes").over(trailing).alias("approve_7d"),
        F.sum("total_votes").over(trailing).alias("total_7d"),
    ).withColumn("pct_7d", rounded_ratio(F.col("approve_7d"), F.col("total_7d"), 3))


def weekly_approval_change(posts: DataFrame) -> DataFrame:
    """Week-over-week change of approval against the candidate's latest
    earlier week present (not necessarily seven days before)."""
    weeks = weekly_approval(posts)
    order = Window.partitionBy("candidate").orderBy("start_of_week")
    return weeks.select(
        "candidate",
        "start_of_week",
        "votes_opinion_pct",
        F.lag("start_of_week").over(order).alias("prev_week"),
        F.lag("votes_opinion_pct").over(order).alias("prev_pct"),
    ).withColumn("change", F.col("votes_opinion_pct") - F.col("prev_pct"))


def normalize_candidates(posts: DataFrame) -> DataFrame:
    """Posts with outer spaces removed from candidate names, so a spelling
    with a trailing space counts toward the same candidate."""
    return posts.withColumn("candidate", F.trim(F.col("candidate")))


def approval_by_normalized_candidate(posts: DataFrame) -> DataFrame:
    """The published summary with candidate names trimmed first."""
    return build_summary(normalize_candidates(posts))
