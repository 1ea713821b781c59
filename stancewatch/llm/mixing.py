"""Mixing sources to target weights along a curriculum.

Every source gets a share of the training words by its weight, but no more than
``limit`` times what it has; what a source cannot give is shared among the
others.  A source's weight changes evenly over training, and a document is put
where the words that its source has been asked for reach it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stancewatch.llm.common import WORD, materialize
from stancewatch.session import broadcast_if_small

WEIGHTS = (5.0, 2.0, 1.0)
# For each weight, how its schedule leans: at 0.5 a source is asked for half as
# much again as its average at the start of training and for half at the end.
LEANS = (-0.5, 0.0, 0.5)
SHARE = 1.5
LIMIT = 2.0
# Parts of a source that are summed and ordered apart from each other.
PARTS_BITS = 10


def _by_source(values: tuple[float, ...]) -> Column:
    """The value of a source by its place in code-point order, repeating."""
    return F.element_at(F.array(*map(F.lit, values)), ((F.col("place") - 1) % len(values) + 1).cast("int"))


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...], share: float, limit: float
) -> DataFrame:
    """The words to take from each source: (source, source_size, place, target).

    With the sources in the order in which they reach their limit, the level
    that a weight of 1 gets is the highest of those that follow from taking the
    first sources whole and sharing the rest by weight.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("place", F.row_number().over(order))
    sources = sources.withColumn("weight", _by_source(weights)).withColumn("most", limit * F.col("source_size"))
    before = Window.orderBy(F.col("most") / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (share * F.sum("source_size").over(everywhere) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everywhere) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    return (
        sources.withColumn("level", level)
        .withColumn("level", F.max("level").over(everywhere))
        .select("source", "source_size", "place", F.least("most", F.col("level") * F.col("weight")).alias("target"))
    )


def _when_asked(share: Column, lean: Column) -> Column:
    """When in training, from 0 to 1, a source has been asked for this share of
    its words: the inverse of the integral of its schedule."""
    slope = 1 + lean
    curved = (slope - F.sqrt(F.greatest(slope * slope - 4 * lean * share, F.lit(0.0)))) / (2 * lean)
    return F.when(lean == 0, share).otherwise(curved)


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    leans: tuple[float, ...] = LEANS,
    share: float = SHARE,
    limit: float = LIMIT,
) -> DataFrame:
    """Choose how much of every document the mix takes, and when.

    ``docs`` has doc_id, source and text.  The mix takes ``share`` times all
    words (runs of anything but ASCII white space) and at most ``limit`` times
    those of a source.  Returns, for each row: doc_id, source, size,
    source_size, target (of its source), taken (words, repeats counted) and
    positions, the points in training from 0 to 1 at which the document begins,
    one for each time it is taken.  The order within a source is a hash of
    doc_id, so reruns agree.  The last document that a source gives may be
    taken in part.  Null sources are one source, the last; null texts have
    size 0 and are not taken.
    """
    order = F.xxhash64("doc_id")
    sizes = materialize(
        docs.select(
            "doc_id",
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            order.alias("order"),
            F.shiftrightunsigned(order, 64 - PARTS_BITS).alias("part"),
        )
    )
    targets = source_targets(sizes, weights, share, limit)
    targets = broadcast_if_small(materialize(targets.withColumn("lean", _by_source(leans))).withColumnRenamed("source", "name"))
    parts = sizes.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.join(targets, F.col("source").eqNullSafe(F.col("name"))).select(
        "place",
        "part",
        "source_size",
        "target",
        "lean",
        F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("part_start"),
    )
    within = Window.partitionBy("place", "part").orderBy("order", "doc_id", "size")
    within = within.rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("part_start") + F.coalesce(F.sum("size").over(within), F.lit(0))
    words = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0)
    last = F.greatest(F.least(words - whole * F.col("source_size") - F.col("start"), F.col("size")), F.lit(0))
    times = (whole + F.when(last > 0, 1).otherwise(0)).cast("int")
    positions = F.transform(
        F.sequence(F.lit(1), times),
        lambda k: _when_asked(((k - 1) * F.col("source_size") + F.col("start")) / words, F.col("lean")),
    )
    return (
        sizes.join(targets.select("name", "place"), F.col("source").eqNullSafe(F.col("name")))
        .join(broadcast_if_small(parts), ["place", "part"])
        .withColumn("start", start)
        .select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            (whole * F.col("size") + last).alias("taken"),
            F.when((F.col("size") > 0) & (times > 0), positions).otherwise(F.array().cast("array<double>")).alias("positions"),
        )
    )


def in_training_order(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The documents that ``mix`` takes, whole and as often as it takes them,
    sorted by their position in training, an added last column.  It is called
    ``position``, with underscores after it if ``docs`` has such a column.  Rows that
    share a doc_id are placed alike."""
    name, taken = "position", {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    placed = mixed.groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max_by("positions", "taken").alias("mixed_at"))
    columns = [docs[name] for name in docs.columns]
    return (
        docs.join(broadcast_if_small(materialize(placed)), F.col("doc_id").eqNullSafe(F.col("mixed_id")))
        .select(*columns, F.explode("mixed_at").alias(name))
        .orderBy(name, "doc_id")
    )
