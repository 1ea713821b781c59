"""Turn the documents of a folder into token ids, ready for training.

Each stage takes what the stage before it kept and returns a DataFrame; ``run``
writes every result to the shared checkpoint folder and reads it again, so a
lost executor never sends a later stage back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancewatch.llm import bpe, mixing, ngram_join, quality, queries
from stancewatch.session import broadcast_if_small, work_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents whose perplexity under trusted text is too high."""
    judged = quality.classify(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    rejected = judged.where("not keep").select("doc_id").distinct()
    return docs.join(broadcast_if_small(rejected), "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    copies = ngram_join.jaccard_join(docs).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(broadcast_if_small(copies), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by the weights of their sources, in training order."""
    return mixing.in_training_order(docs, mixing.mix(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document taken, in training order, with a digest of the bytes
    that they decode to.  The stage before adds the position in training as the last
    column."""
    ranks = queries.ranks()
    placed = docs.select(F.struct("doc_id", F.col(docs.columns[-1]).alias("position")).alias("place"), "text")
    encoded = (
        bpe.encode(placed, ranks, key="place")
        .select("place.doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"), "place.position")
        .orderBy("position", "doc_id")
    )
    return bpe.decode(encoded, ranks).withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
