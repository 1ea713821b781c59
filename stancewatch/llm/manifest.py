"""A Merkle manifest of a set of documents: one root digest vouches for all of them.

Every language has a tree of its own, whose leaves are the documents in order of
doc_id; the roots of these trees are the leaves of one more tree.  A node is the
digest of its two children, or of one where a level has an odd number of nodes.

Trees are written as an append log, in postorder: a node follows its children as
soon as it is complete.  Builders work side by side on aligned runs of
``2 ** HEIGHT`` leaves, whose subtrees are contiguous pieces of the log; the roots of
these pieces are the leaves of the next tier.  In such a log the place of every
node follows from its level and its last leaf alone, so the siblings that prove a
document are looked up by position, without walking the tree.

Null values have a leaf text of their own.  Rows that repeat a doc_id are leaves of
their own, in order of their digests.  An empty table has no root and no rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stancewatch.llm.common import stored
from stancewatch.session import broadcast_if_small

# A builder holds a subtree of this many levels above its leaves.
HEIGHT = 10
# monotonically_increasing_id keeps the partition above these bits.
ROW_BITS = 33
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
SEGMENT = "tree string, block long, leaves long, nodes array<string>"
STEPS = "array<struct<left: string, right: string>>"


def record_digest(*fields: Column) -> Column:
    """The leaf of a document: each field as ``-`` if null, else as its number of
    UTF-8 bytes, a colon and its value."""
    texts = [field.cast("string") for field in fields]
    parts = [F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts), 256)


def fold(digest: Column, steps: Column) -> Column:
    """The root that ``digest`` leads to along the siblings of a proof."""
    return F.aggregate(steps, digest, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def siblings_digest(steps: Column) -> Column:
    """One digest for all siblings of a proof, from the leaf up."""
    return F.sha2(F.array_join(F.transform(steps, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _levels(leaves: int, height: int) -> int:
    return min(height, (leaves - 1).bit_length())


def log_position(level: np.ndarray, node: np.ndarray, leaves: int) -> np.ndarray:
    """Where the log of a tree holds a node, counted from the left in its level.

    A node is written right after its last leaf and the nodes below it.  Before
    leaf i stand i leaves and the i - popcount(i) nodes that they complete.
    """
    last = np.minimum((node + 1) << level, leaves) - 1
    return 2 * last - np.bitwise_count(last) + level


def write_log(leaves: list[str], levels: int) -> list[str]:
    """The nodes of a subtree in postorder, as its leaves arrive."""
    log, waiting = [], [""] * levels
    for at, node in enumerate(leaves):
        log.append(node)
        for level in range(levels):
            left = ""
            if at >> level & 1:
                left = waiting[level]
            elif at + 1 < len(leaves):
                waiting[level] = node
                break
            node = sha256((left + node).encode()).hexdigest()
            log.append(node)
    return log


def _build(nodes: pa.Table, height: int) -> pa.Table:
    nodes = nodes.sort_by("index")
    leaves = nodes["leaves"][0].as_py()
    log = write_log(nodes["digest"].to_pylist(), _levels(leaves, height))
    return pa.table({"tree": nodes["tree"][:1], "block": nodes["block"][:1], "leaves": [leaves], "nodes": [log]})


def _prove(nodes: pa.Table, segment: pa.Table, height: int) -> pa.Table:
    """Add to every node the siblings that its piece of the log holds."""
    log = segment["nodes"].combine_chunks().flatten()
    own = len(nodes)
    levels = _levels(segment["leaves"][0].as_py(), height)
    at = nodes["index"].to_numpy() & ((1 << height) - 1)
    width = min(segment["leaves"][0].as_py() - (int(segment["block"][0].as_py()) << height), 1 << height)
    level = np.arange(levels)
    sibling = at[:, None] >> level ^ 1
    exists = sibling << level < width
    place = np.where(exists, log_position(level, sibling, width), 0)
    found = pa.compute.fill_null(log.take(pa.array(place.ravel(), mask=~exists.ravel())), "").cast("string")
    left = (sibling & 1 == 0).ravel()
    sides = [pa.compute.if_else(pa.array(side), found, "") for side in (left, ~left)]
    offsets = pa.array(np.arange(own + 1, dtype=np.int32) * levels)
    steps = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(sides, ["left", "right"]))
    return nodes.append_column("steps", steps)


@dataclass(frozen=True)
class Forest:
    """Trees over placed leaves: the nodes and the log of each tier, each tree's root,
    and the levels in a piece of the log."""

    tiers: list[tuple[DataFrame, DataFrame]]
    roots: DataFrame
    height: int


def place(rows: DataFrame, order: list[str]) -> DataFrame:
    """Number the leaves of every ``tree`` from 0 in the given order (``index``) and
    count them (``leaves``).

    Rows are sorted over all tasks; a row's number is its place in its partition
    plus what the partitions before it hold of the same tree, so one large tree is
    shared among many tasks.
    """
    order = ["tree", *order]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "leaves")
    part = F.shiftright("row", ROW_BITS).alias("part")
    tree = Window.partitionBy("tree")
    parts = rows.groupBy("tree", part).agg(F.min("row").alias("first"), F.count("*").alias("size"))
    before = F.sum("size").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select(
        "tree", "part", "first", F.coalesce(before, F.lit(0)).alias("before"), F.sum("size").over(tree).alias("leaves")
    )
    placed = rows.withColumn("part", part).join(broadcast_if_small(parts), ["tree", "part"])
    return placed.withColumn("index", F.col("before") + F.col("row") - F.col("first")).drop("part", "row", "first", "before")


def _blocks(nodes: DataFrame, height: int) -> DataFrame:
    return nodes.withColumn("block", F.shiftright("index", height))


def grow(leaves: DataFrame, height: int = HEIGHT) -> Forest:
    """Write the log of all trees over placed leaves (tree, index, leaves, digest)."""

    def build(nodes: pa.Table) -> pa.Table:
        return _build(nodes, height)

    most = leaves.agg(F.max("leaves")).first()[0] or 0
    nodes, tiers = leaves, []
    while most > 1:
        blocks = _blocks(nodes.select("tree", "index", "leaves", "digest"), height)
        log = stored(blocks.groupBy("tree", "block").applyInArrow(build, SEGMENT), "log")
        tiers.append((nodes, log))
        above = F.ceil(F.col("leaves") / (1 << height)).cast("long").alias("leaves")
        nodes = log.select("tree", F.col("block").alias("index"), above, F.element_at("nodes", -1).alias("digest"))
        most = -(-most >> height)
    return Forest(tiers, nodes.select("tree", F.col("digest").alias("root")), height)


def prove(forest: Forest, leaves: DataFrame) -> DataFrame:
    """Add to every leaf its siblings up to the root of its tree (``steps``) and
    that ``root``."""
    height = forest.height

    def look_up(nodes: pa.Table, log: pa.Table) -> pa.Table:
        return _prove(nodes, log, height)

    above = forest.roots.select("tree", F.lit(0).cast("long").alias("block"), "root", F.array().cast(STEPS).alias("higher"))
    proved = leaves.withColumn("steps", F.array().cast(STEPS)).join(broadcast_if_small(above.select("tree", "root")), "tree")
    for nodes, log in reversed(forest.tiers):
        members = _blocks(nodes, height)
        fields = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in members.schema.fields)
        proved = (
            members.groupBy("tree", "block")
            .cogroup(log.groupBy("tree", "block"))
            .applyInArrow(look_up, f"{fields}, steps {STEPS}")
            .join(broadcast_if_small(above), ["tree", "block"])
            .withColumn("steps", F.concat("steps", "higher"))
            .drop("block", "higher")
        )
        above = proved.select("tree", F.col("index").alias("block"), "root", F.col("steps").alias("higher"))
    return proved


def document_proofs(docs: DataFrame, received: Column | None = None, height: int = HEIGHT) -> DataFrame:
    """The manifest of ``docs`` and a proof for every document.

    ``docs`` has doc_id, source, lang, n_chars and text; other columns are ignored.
    Returns for each row: doc_id, leaf, subroot (of its language), root, steps (the
    siblings on the way to the root, ``left`` and ``right`` of it, empty where there
    is none) and received: the digest of the document as someone else holds it, by
    default the leaf.  ``fold(received, steps)`` equals root if that copy is intact.
    """
    leaf = record_digest(*map(F.col, FIELDS))
    language = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    rows = docs.select(
        language.alias("tree"), "doc_id", leaf.alias("digest"), (leaf if received is None else received).alias("received")
    )
    leaves = place(rows, ["doc_id", "digest", "received"])
    forest = grow(leaves, height)
    top = place(forest.roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("digest")), ["name"])
    tops = prove(grow(top, height), top).select(
        F.col("name").alias("tree"), F.col("root").alias("top"), F.col("steps").alias("last")
    )
    return (
        prove(forest, leaves)
        .join(broadcast_if_small(tops), "tree")
        .select(
            "doc_id",
            F.col("digest").alias("leaf"),
            F.col("root").alias("subroot"),
            F.col("top").alias("root"),
            F.concat("steps", "last").alias("steps"),
            "received",
        )
    )
