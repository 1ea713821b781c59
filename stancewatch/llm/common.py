"""Helpers that several corpus operators share."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancewatch.session import checkpoint_dir, work_dir

# Words are runs of anything but ASCII white space, as a Java pattern.
WORD = r"[^\x20\x09-\x0D]+"
# Text bytes handed to a Python worker at once, so that long documents do not
# add up to more than a worker can hold.
BATCH_BYTES = "8m"
# Texts that a task works on together.
BLOCK_CHARS = 8_000_000


def bounded_batches(df: DataFrame) -> DataFrame:
    """Bound the Arrow batches of the session by bytes as well as by rows."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return df


def text_blocks(batches: Iterable[pa.RecordBatch], chars: int = BLOCK_CHARS) -> Iterator[tuple[list, list[str]]]:
    """Keys and texts, in blocks of ``chars``.  A longer document is a block of its own."""
    keys, texts, size = [], [], 0
    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            text = text or ""
            if texts and size + len(text) > chars:
                yield keys, texts
                keys, texts, size = [], [], 0
            keys.append(key)
            texts.append(text)
            size += len(text)
    if texts:
        yield keys, texts


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, into the shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once, as a table in the shared checkpoint folder, and read it."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of finished steps: it does so only once
    the driver has collected their references."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


class Scratch:
    """Tables that one run makes in the shared checkpoint folder and removes again."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = work_dir(spark, name)
        self.tables = 0

    def keep(self, df: DataFrame) -> DataFrame:
        """Compute ``df`` once.  Its size is then known, so Spark picks the small tables
        to broadcast without counting them first."""
        path = f"{self.folder}/{self.tables}"
        self.tables += 1
        # Small row groups, as every task of an executor holds one while it writes.
        df.write.option("parquet.block.size", 32 << 20).parquet(path)
        return self.spark.read.parquet(path)

    def remove(self) -> None:
        """Remove the tables and what they were made from."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        release_shuffles(self.spark)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def deflate(values: np.ndarray) -> bytes:
    """Compress an integer array: its bytes are stored by significance, which
    puts the many zero bytes of small numbers next to each other."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize)
    return zstandard.compress(np.ascontiguousarray(planes.T).tobytes(), 3)


def inflate(data: bytes, dtype: str) -> np.ndarray:
    """The array that ``deflate`` stored."""
    size = np.dtype(dtype).itemsize
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(dtype)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, one range after another."""
    ends = np.cumsum(lengths)
    numbers = np.repeat((starts - (ends - lengths)).astype(np.int32), lengths)
    numbers += np.arange(len(numbers), dtype=np.int32)
    return numbers


def connected_components(
    links: DataFrame,
    left: str,
    right: str,
    max_rounds: int = 60,
    keep: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Label every node of ``links`` with the smallest node that it reaches.

    Returns (node, component).  Alternates two steps until nothing changes:
    every node links its larger neighbours to its smallest neighbour, then its
    smaller neighbours to the smallest of them.  Both keep what is connected
    connected and shorten paths, so the number of rounds grows with the
    logarithm of the longest path.  Rows of one hot node are only ever reduced
    to their minimum and joined back, never gathered.  ``keep`` stores each round.
    """
    edges = links.select(F.col(left).alias("u"), F.col(right).alias("v"))
    edges = keep(edges.where("u <> v").distinct())
    before = None
    for _ in range(max_rounds):
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u <> v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        edges = keep(
            small.select("u", F.col("m").alias("v"))
            .unionAll(small.select(F.col("v").alias("u"), F.col("m").alias("v")))
            .where("u <> v")
            .distinct()
        )
        state = edges.agg(
            F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        ).first()
        if state == before:
            break
        before = state
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    stars = edges.groupBy("u").agg(F.min("v").alias("component"))
    roots = stars.select(F.col("component").alias("u"), "component").distinct()
    return stars.unionAll(roots).select(F.col("u").alias("node"), "component")
