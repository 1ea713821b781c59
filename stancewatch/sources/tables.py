"""Declared-schema readers for the landed, lookup and stored tables.

Each reader checks the file's own columns against the declared schema before
binding it, so a file that does not fit fails loudly instead of reading as
nulls.  The check reads only file metadata.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stancewatch import schemas
from stancewatch.functions.text import tokens


class SchemaMismatch(ValueError):
    """A source's columns do not fit the declared schema."""


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` stored as one Parquet dataset in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _compatible(declared: T.DataType, found: T.DataType) -> bool:
    if isinstance(declared, T.StructType) and isinstance(found, T.StructType):
        found_fields = {f.name: f.dataType for f in found.fields}
        return all(
            f.name in found_fields and _compatible(f.dataType, found_fields[f.name])
            for f in declared.fields
        )
    if isinstance(declared, T.ArrayType) and isinstance(found, T.ArrayType):
        return _compatible(declared.elementType, found.elementType)
    if isinstance(declared, T.TimestampType):
        return isinstance(found, (T.TimestampType, T.TimestampNTZType))
    return declared == found


def check_schema(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> None:
    """Raise :class:`SchemaMismatch` unless every declared column is present
    in the files with a fitting type.  Self-describing formats only."""
    if fmt not in ("parquet", "orc"):
        return
    found = spark.read.format(fmt).load(path).schema
    if not _compatible(schema, found):
        raise SchemaMismatch(f"{path}: expected {schema.simpleString()}, found {found.simpleString()}")


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files with a header line by the names of their columns, in any order.

    Cells keep what they hold: line breaks of any kind, doubled quotes, backslashes and
    outer white space.  An empty cell is null, a quoted empty one is an empty text.  A
    header that lacks a declared column, or has it twice, raises
    :class:`SchemaMismatch`."""
    header = spark.read.text(path, lineSep="\n").first()
    line_end = "\r\n" if header is not None and header[0].endswith("\r") else "\n"
    # The reader takes quoted empty cells for nulls unless they have a text of their own.
    empty = uuid.uuid4().hex
    cells = spark.read.csv(
        path,
        header=True,
        multiLine=True,
        lineSep=line_end,
        escape='"',
        charToEscapeQuoteEscaping='"',
        emptyValue=empty,
        enforceSchema=False,
    )
    missing = [name for name in schema.names if cells.columns.count(name) != 1]
    if missing:
        raise SchemaMismatch(f"{path}: the header must have {', '.join(missing)} once, found {', '.join(cells.columns)}")

    def cell(field: T.StructField):
        value = F.col(f"`{field.name}`")
        return F.when(value == empty, F.lit("")).otherwise(value).cast(field.dataType).alias(field.name)

    return cells.select(*map(cell, schema.fields))


def read_declared(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a table by its declared schema; for CSV see :func:`read_csv`."""
    if fmt == "csv":
        return read_csv(spark, path, schema)
    check_schema(spark, path, schema, fmt)
    return spark.read.schema(schema).format(fmt).load(path)


def scan_raw_posts(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Every landing of every post, values as landed."""
    return read_declared(spark, path, schemas.RAW_POSTS, fmt)


def read_search_responses(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Saved archive responses, one row per response, nested list kept."""
    if fmt == "json":
        return spark.read.schema(schemas.SEARCH_RESPONSES).json(path, multiLine=True)
    return read_declared(spark, path, schemas.SEARCH_RESPONSES, fmt)


def flatten_responses(responses: DataFrame) -> DataFrame:
    """One row per listed post with its 1-based list position.

    Null or empty lists give no rows; response copies keep their own rows.
    """
    return responses.select(
        "response_id",
        "query",
        "after_utc",
        "before_utc",
        "fetched_at",
        F.posexplode("data").alias("pos", "post"),
    ).select(
        "response_id",
        (F.col("pos") + 1).cast("int").alias("list_pos"),
        "query",
        "after_utc",
        "before_utc",
        "fetched_at",
        "post.id",
        "post.author",
        "post.created_utc",
        "post.score",
        "post.title",
        "post.selftext",
    )


def scan_search_responses(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return flatten_responses(read_search_responses(spark, path, fmt)).drop("fetched_at")


def with_terms(watchlist: DataFrame) -> DataFrame:
    """Adds ``terms``: the query's tokens in order (null for a null query)."""
    return watchlist.withColumn("terms", tokens(F.col("query")))


def load_watchlist(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Candidate and query pairs in workbook order, with each query's terms."""
    return with_terms(read_declared(spark, path, schemas.WATCHLIST, fmt))


def load_labeled_sample(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Hand-labeled texts, values unchanged (line breaks and nulls kept)."""
    return read_declared(spark, path, schemas.LABELED_SAMPLE, fmt)


def import_sheets(spark: SparkSession, watchlist: str, labeled_sample: str) -> DataFrame:
    """The rows of both workbooks from their CSV exports, in one table: which ``sheet``,
    its row number, the candidate or label (``name``) and the query or text
    (``content``), all as written."""
    listed = read_csv(spark, watchlist, schemas.WATCHLIST)
    labeled = read_csv(spark, labeled_sample, schemas.LABELED_SAMPLE)
    return listed.selectExpr("'watchlist' AS sheet", "query_rank AS row_no", "candidate AS name", "query AS content").unionAll(
        labeled.selectExpr("'labeled_sample'", "row_id", "correct_sentiment", "text")
    )


def load_lexicon(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_declared(spark, path, schemas.LEXICON, fmt)


def load_modifiers(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_declared(spark, path, schemas.MODIFIERS, fmt)


def load_posts(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, schemas.POSTS)
