"""The corpus operators, each applied to its whole table in a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancewatch.llm import (
    bpe,
    chat,
    embedding_dedup,
    licenses,
    mixing,
    ngram_join,
    quality,
    repeats,
    token_counts,
    top_k,
    toxicity,
    url_filter,
)

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
PIECES = "piece_bpe_32k.model"
TOXIC_SCORE = 0.7
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def ranks(folder: str | None = None) -> bytes:
    """The multilingual BPE vocabulary in ``folder``, by default TOKENIZER_DIR."""
    return bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the
    bytes that the ids decode to."""
    vocabulary = ranks()
    decoded = bpe.decode(bpe.encode(_table(spark, tables_dir, "documents"), vocabulary), vocabulary)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document a mix by source takes, in training order."""
    mixed = mixing.mix(_table(spark, tables_dir, "documents"))
    first = F.get("positions", F.lit(0))
    return mixed.withColumn("position", first).drop("positions").orderBy(F.asc_nulls_last("position"), "doc_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of every document and whether it is kept."""
    return quality.classify(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of five-word shingles overlap by 80 %."""
    return ngram_join.jaccard_join(_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others."""
    vectors = top_k.quantize(_table(spark, tables_dir, "embeddings"))
    return top_k.top_k(vectors.where("id % 20 = 0"), vectors)


def judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page is allowed by rules or, without one, by its host's links."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.filter_urls(_table(spark, tables_dir, "pages"), rules)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Digests of conversations, read back from their formatted text, and of what
    a model would learn from."""
    formatted = chat.format_conversations(turns)
    learned = F.array_join(
        F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: chat.unescape(s["text"])), ""
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (
        formatted.withColumn("turns", chat.read_turns(F.col("formatted")))
        .withColumn("learned", learned)
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(said, 256).alias("turns_sha256"),
            F.length("learned").cast("long").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
            "valid",
        )
    )


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of unigram tokens of every document."""
    vocabulary = token_counts.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], PIECES))
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"), vocabulary).select("doc_id", "n_tokens")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that documents name or hold."""
    return licenses.scan_licenses(_table(spark, tables_dir, "documents"), licenses.templates(spark))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.9."""
    return embedding_dedup.near_copies(_table(spark, tables_dir, "embeddings"))


def repeat_digests(docs: DataFrame) -> DataFrame:
    """The longest periodic run of every text, with digests of all runs and of the
    text without its repeats."""
    longest = F.element_at(
        F.array_sort(F.transform("runs", lambda r: F.struct((-r["length"]).alias("short"), r["start"].alias("start"), r["period"].alias("period")))), 1
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (
        repeats.periodic_runs(docs)
        .withColumn("longest", F.when(F.size("runs") > 0, longest))
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "longest.start",
            (-F.col("longest.short")).alias("length"),
            "longest.period",
            F.floor(-1000 * F.col("longest.short") / F.col("longest.period")).alias("exponent_milli"),
            F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic every document is.  A third of the documents, by a checksum of
    their ids, is held out: their labels are not learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    grammar = toxicity.learn(docs, _table(spark, tables_dir, "labels").where(~held_out))
    return toxicity.score(docs, grammar).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    )
