"""Declared schemas of every table the library reads or writes.

Nothing is inferred: readers bind these schemas by column name and refuse
files whose columns do not fit them.
"""

from pyspark.sql import types as T

RAW_POSTS = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("author", T.StringType()),
        T.StructField("created_utc", T.LongType()),
        T.StructField("score", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("selftext", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

ARCHIVE_POST = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("created_utc", T.LongType()),
        T.StructField("score", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("selftext", T.StringType()),
        T.StructField("num_comments", T.LongType()),
    ]
)

SEARCH_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("query", T.StringType()),
        T.StructField("after_utc", T.LongType()),
        T.StructField("before_utc", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("data", T.ArrayType(ARCHIVE_POST)),
    ]
)

WATCHLIST = T.StructType(
    [
        T.StructField("query_rank", T.LongType()),
        T.StructField("candidate", T.StringType()),
        T.StructField("query", T.StringType()),
    ]
)

POSTS = T.StructType(
    [
        T.StructField("pk", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("text", T.StringType()),
        T.StructField("votes", T.LongType()),
        T.StructField("candidate", T.StringType()),
        T.StructField("polarity", T.DoubleType()),
        T.StructField("subjectivity", T.DoubleType()),
        T.StructField("post_month", T.DateType()),
    ]
)

POST_COLUMNS = [f.name for f in POSTS.fields]

LABELED_SAMPLE = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("correct_sentiment", T.StringType()),
    ]
)

LEXICON = T.StructType(
    [
        T.StructField("token", T.StringType()),
        T.StructField("valence", T.DecimalType(3, 1)),
        T.StructField("subjectivity", T.DecimalType(3, 2)),
    ]
)

MODIFIERS = T.StructType(
    [
        T.StructField("token", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("intensity", T.DecimalType(3, 2)),
    ]
)

SUMMARY = T.StructType(
    [
        T.StructField("pk", T.StringType()),
        T.StructField("candidate", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("opinion", T.StringType()),
        T.StructField("votes", T.LongType()),
        T.StructField("votes_opinion", T.LongType()),
        T.StructField("weighted_votes_opinion", T.DoubleType()),
        T.StructField("total_votes", T.LongType()),
        T.StructField("total_weighted_votes", T.DoubleType()),
        T.StructField("votes_opinion_pct", T.DoubleType()),
        T.StructField("weighted_votes_opinion_pct", T.DoubleType()),
        T.StructField("time_frame", T.StringType()),
    ]
)

SUMMARY_COLUMNS = [f.name for f in SUMMARY.fields]
