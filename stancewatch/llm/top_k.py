"""Exact search for the vectors with the highest inner products.

Vectors are cut into slices of dimensions, and a score is the sum of one score
for each slice.  Three phases find the best without adding up all of them:

1. Each slice gives its own best candidates for every query.  The k-th best of
   their whole scores is a safe cutoff: the true one is no lower.
2. A candidate that reaches the cutoff has at least ``cutoff / slices`` in one
   slice.  Each slice gives all candidates that do.
3. The whole scores of these candidates are worked out exactly.

Queries and candidates are packed into blocks of fixed size, and a task works
on one pair of blocks at a time.  It keeps the best k of the queries at hand, so what
it passes on grows with the queries, not with the candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stancewatch.llm.common import materialize, shuffle_partitions

K = 20
SLICES = 2
QUERY_BLOCK = 512
CANDIDATE_BLOCK = 4096
# Query blocks whose best entries a task keeps at a time.
HELD_BLOCKS = 64


def quantize(vectors: DataFrame, scale: float = 64.0) -> DataFrame:
    """(id, vector): every component x as floor(scale * x).

    ``vectors`` has vec_id and embedding.  Vectors that are null or hold null or
    non-finite components are left out.
    """
    numbers = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("double"))
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & F.col("vec_id").isNotNull() & whole).select(
        F.col("vec_id").alias("id"), numbers.alias("vector")
    )


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Blocks (block, ids, matrix) of up to ``rows`` vectors of the same length."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, task = 0, TaskContext.get().partitionId()
        for batch in batches:
            ids = batch.column("id").to_numpy()
            lengths = batch.column("vector").value_lengths().to_numpy()
            ends = np.cumsum(lengths)
            values = batch.column("vector").flatten().to_numpy()
            for length in np.unique(lengths):
                own = np.flatnonzero(lengths == length)
                for at in range(0, len(own), rows):
                    part = own[at : at + rows]
                    matrix = values[(ends[part] - length)[:, None] + np.arange(length)]
                    yield pa.RecordBatch.from_pydict(
                        {
                            "block": [task << 32 | number],
                            "length": [int(length)],
                            "ids": [ids[part].tobytes()],
                            "matrix": [np.ascontiguousarray(matrix).tobytes()],
                        }
                    )
                    number += 1

    return materialize(vectors.mapInArrow(run, "block long, length long, ids binary, matrix binary"))


def _meet(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Every query block with every candidate block: the query blocks are sent
    to each group of candidate blocks."""
    groups = shuffle_partitions(queries.sparkSession)
    q = queries.select(
        "length",
        *(F.col(c).alias(f"q_{c}") for c in queries.columns if c != "length"),
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"),
    )
    c = candidates.withColumn("group", F.pmod(F.xxhash64("block"), F.lit(groups)).cast("int"))
    # Queries first: a task that joins by sorting then goes through all candidates of
    # one query block before the next.
    return q.join(c, ["length", "group"])


def _scores(row: dict, slices: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Ids of queries and candidates and their scores in each slice."""
    query_ids, ids = (np.frombuffer(row[c], np.int64) for c in ("q_ids", "ids"))
    q = np.frombuffer(row["q_matrix"]).reshape(len(query_ids), -1)
    c = np.frombuffer(row["matrix"]).reshape(len(ids), -1)
    parts = zip(np.array_split(q, slices, axis=1), np.array_split(c, slices, axis=1))
    return query_ids, ids, [a @ b.T for a, b in parts]


def _best(entries: np.ndarray, k: int) -> np.ndarray:
    """The k best distinct entries (query, vector, score) of every query."""
    query, vector, score = entries
    entries = entries[:, np.lexsort((vector, -score, query))]
    entries = entries[:, np.any(np.diff(entries, axis=1, prepend=entries[:, :1] - 1) != 0, axis=0)]
    first = np.searchsorted(entries[0], entries[0])
    return entries[:, np.arange(entries.shape[1]) - first < k]


def _entries(k: int, slices: int, with_cutoff: bool):
    """The best candidates (query_id, vec_id, score) that the slices of a task's blocks
    give."""

    def entries(found: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(list(map(pa.array, found)), names=["query_id", "vec_id", "score"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                query_ids, ids, scores = _scores(row, slices)
                chosen = np.zeros((len(query_ids), len(ids)), bool)
                if with_cutoff:
                    cutoff = np.frombuffer(row["q_cutoff"])[:, None]
                    for own in scores:
                        chosen |= own >= cutoff / slices
                else:
                    for own in scores:
                        best = np.argpartition(-own, min(k, len(ids) - 1), axis=1)[:, : k + 1]
                        np.put_along_axis(chosen, best, True, axis=1)
                chosen &= query_ids[:, None] != ids
                a, b = np.nonzero(chosen)
                total = sum(own[a, b] for own in scores)
                if with_cutoff:
                    keep = total >= cutoff[a, 0]
                    a, b, total = a[keep], b[keep], total[keep]
                found = np.stack([query_ids[a], ids[b], total.astype(np.int64)])
                earlier = held.pop(row["q_block"], found[:, :0])
                held[row["q_block"]] = _best(np.concatenate([earlier, found], axis=1), k)
                if len(held) > HELD_BLOCKS:
                    yield entries(held.pop(next(iter(held))))
        yield from map(entries, held.values())

    return run


def top_k(queries: DataFrame, candidates: DataFrame, k: int = K, slices: int = SLICES) -> DataFrame:
    """The ``k`` highest inner products of every query: query_id, rank, vec_id, score.

    Both inputs have id (long) and vector (array<double> of whole numbers).
    Ties go to the smaller id.  A query is no candidate of its own, only vectors
    of the same length are compared, and a query with fewer candidates gets them
    all.
    """
    schema = "query_id long, vec_id long, score long"
    found, asked = _blocks(candidates, CANDIDATE_BLOCK), _blocks(queries, QUERY_BLOCK)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    gathered = _meet(asked, found).mapInArrow(_entries(k, slices, False), schema).distinct()
    ranked = gathered.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    cutoffs = ranked.where(F.col("rank") == k).select("query_id", F.col("score").alias("cutoff"))

    # The cutoffs go to the block of their query, in the order of its ids.
    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, ids in zip(batch.column("block").to_pylist(), batch.column("ids").to_pylist()):
                own = np.frombuffer(ids, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(own), block)), pa.array(np.arange(len(own))), pa.array(own)],
                    names=["block", "at", "query_id"],
                )

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [np.array(own, np.float64).tobytes() for own in batch.column("cutoffs").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("block"), pa.array(packed, pa.binary())], names=["block", "cutoff"]
            )

    lowest = F.coalesce(F.col("cutoff").cast("double"), F.lit(-math.inf))
    by_block = (
        asked.select("block", "ids")
        .mapInArrow(unpack, "block long, at long, query_id long")
        .join(cutoffs, "query_id", "left")
        .groupBy("block")
        .agg(F.array_sort(F.collect_list(F.struct("at", lowest.alias("cutoff")))).alias("all"))
        .select("block", F.transform("all", lambda x: x["cutoff"]).alias("cutoffs"))
        .mapInArrow(pack, "block long, cutoff binary")
    )
    resolved = _meet(asked.join(by_block, "block"), found).mapInArrow(_entries(k, slices, True), schema)
    return (
        resolved.distinct()
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
