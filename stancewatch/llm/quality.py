"""Quality by perplexity under a word n-gram model of trusted text.

The model is an interpolated modified Kneser-Ney model of word pairs.  Words and
runs of punctuation count as they are written, so the model grows with the
trusted text.  Its counts, contexts and back-off probabilities are joined in Spark.

A text's surprise is a sum with one term for each word and one for each pair that
the model knows (``weigh``).  So documents need no table of the whole model: their
words and pairs are dealt out by hash, meet their terms there, and only sums come
back.  Terms of the most frequent pairs, bounded in number, are looked up on the way.

A document is rejected when its perplexity is well above a quantile of that of
held-out trusted documents in its language.  A language without trusted text
has no such range, and its documents are kept.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from stancewatch.llm.common import (
    Scratch,
    bounded_batches,
    deflate,
    inflate,
    materialize,
    release_shuffles,
    shuffle_partitions,
    stored,
    text_blocks,
)
from stancewatch.session import broadcast_if_small

# Characters of scripts that put no spaces between words are words of their own.
UNSPACED = "぀-ヿ㐀-鿿"
# Very long runs are cut, so that each part of them counts.
WORD = re.compile(rf"[{UNSPACED}]|[^\W{UNSPACED}]{{1,24}}|[^\w\s]{{1,3}}")
# Share of the trusted documents of a language that the threshold keeps.
QUANTILE = 0.995
# Perplexities up to so many times the quantile pass.
MARGIN = 1.4
# A quantile of n documents is uncertain by so many bits, divided by the root of n.
UNCERTAIN_BITS = 2.5
# One in so many trusted documents is not trained on but sets the thresholds:
# a model finds the texts that it was trained on less surprising than others.
HELD_OUT = 4
# So many words of average held-out text are added to every document, so that
# a few unusual words don't condemn a short one.
PRIOR_WORDS = 16
# Discounts where too few n-grams are rare to estimate them.
DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)
# The terms of so many pairs at most, and of words as frequent, go to every task.  All
# others are met by shuffling.
FREQUENT_KEPT = 1_000_000
# Words and pairs are dealt out by hashes of so many bits.
KEY_BITS = 40
MOST_BUCKETS = 64
# Terms that a task packs together.
TERMS_PACKED = 1_000_000
# Characters of the texts whose words a task looks up together.  Each word takes about a
# hundred bytes meanwhile.
LOOKED_UP_CHARS = 2_000_000
# Takes the place of the second word in the key of a single word.
ALONE = 1
# A word that equals both words before it counts as this one, which the model never
# knows, so that texts that only repeat common words are unusual, too.
REPEAT = 2


@dataclass(frozen=True)
class Model:
    """``terms`` holds those of all words and pairs of trusted text, dealt out by hash,
    but for the frequent ones in ``often``.  ``unknown`` is the log probability of any
    other word."""

    terms: DataFrame
    often: tuple[np.ndarray, np.ndarray]
    unknown: float


def _sequence(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, with 0 before, between and after the
    texts and ``REPEAT`` for words said again and again, and the number of words in each."""
    slots: dict[str, int] = defaultdict(count().__next__)
    edge = np.array([slots[""]], np.uint32)
    found = [edge]
    for text in texts:
        found += [np.fromiter(map(slots.__getitem__, WORD.findall(text)), np.uint32), edge]
    hashes = np.fromiter(map(xxhash.xxh32_intdigest, slots), np.uint32, len(slots))
    hashes[0] = 0
    spelled = np.fromiter((word[:1].isalnum() for word in slots), bool, len(slots))
    order = np.concatenate(found)
    words = hashes[order]
    same = (words[1:] == words[:-1]) & spelled[order[1:]]
    words[2:][same[1:] & same[:-1]] = REPEAT
    return words, np.fromiter(map(len, found[1::2]), np.int64, len(texts))


def _pairs(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    return first.astype(np.uint64) << np.uint64(32) | np.asarray(second).astype(np.uint64)


def _keys(pairs: np.ndarray) -> np.ndarray:
    """Evenly spread numbers of ``KEY_BITS`` bits."""
    mixed = pairs * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return mixed >> np.uint64(64 - KEY_BITS)


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each block of texts has each pair of words."""
    for _, texts in text_blocks(batches):
        words, _ = _sequence([text for text in texts if WORD.search(text)])
        words = words[words != REPEAT]
        pairs = np.sort(_pairs(words[:-1], words[1:]))
        first = np.flatnonzero(np.diff(pairs, prepend=~pairs[:1]))
        both = pairs[first].view(np.uint32).reshape(-1, 2).view(np.int32)
        n = np.diff(first, append=len(pairs))
        yield pa.RecordBatch.from_arrays(
            [pa.array(both[:, 1]), pa.array(both[:, 0]), pa.array(n)], names=["context", "word", "n"]
        )


def _discounts(counts: DataFrame) -> tuple[float, ...]:
    """Modified Kneser-Ney discounts for n-grams seen once, twice and more often."""
    n = counts.agg(*(F.count_if(F.col("n") == k).alias(str(k)) for k in range(1, 5))).first()
    if not all(n):
        return DEFAULT_DISCOUNTS
    y = n[0] / (n[0] + 2 * n[1])
    return tuple(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.0), float(k)) for k in (1, 2, 3))


def _discount(n: Column, by: tuple[float, ...]) -> Column:
    return F.when(n == 1, by[0]).when(n == 2, by[1]).when(n > 2, by[2]).otherwise(0.0)


def weigh(counts: DataFrame, keep: Callable[[DataFrame], DataFrame] = materialize) -> tuple[DataFrame, float] | None:
    """(context, word, n, term) for each pair and, with ``ALONE`` as word, each single
    word, and the log probability of any other word.  ``counts`` has (context, word, n),
    one row for each pair of trusted text.  ``keep`` stores the vocabulary.

    With p1 for the probability of a word after any other, and b for the share that
    its context leaves to pairs not seen, a pair has the log probability

        log b(context) + log p1(word) + log(1 + (n - discount) / (held back * p1(word)))

    where the last term is 0 for pairs not seen.  Each word of a text follows one
    and is followed by one, so its own term is log p1 + log b.
    """
    by = _discounts(counts)
    held = _discount(F.col("n"), by)
    after = counts.groupBy("context").agg(F.sum("n").alias("total"), F.sum(held).alias("held_back"))
    before = counts.groupBy("word").agg(F.count("*").alias("n"))
    words = keep(after.join(before.withColumnRenamed("word", "context"), "context"))
    own = _discounts(words)
    held_own = _discount(F.col("n"), own)
    pairs, kinds, rest = words.agg(F.sum("n"), F.count("*"), F.sum(held_own)).first()
    if not pairs:
        return None
    # One more kind of word stands for all that are unknown.
    unknown = max(rest / pairs, 1e-9) / (kinds + 1)
    p = (F.col("n") - held_own) / pairs + unknown
    # A discount of 0 leaves nothing to pairs not seen.
    kept = F.greatest(F.col("held_back"), F.lit(1e-9))
    single = words.select(
        "context",
        F.lit(ALONE).alias("word"),
        F.col("total").alias("n"),
        (F.log2(p) + F.log2(kept / F.col("total")) - float(np.log2(unknown))).cast("float").alias("term"),
    )
    # The vocabulary grows with the corpus, so it is left to Spark whether to broadcast it.
    contexts = words.select("context", kept.cast("float").alias("kept"))
    follows = words.select(F.col("context").alias("word"), p.cast("float").alias("p"))
    joined = counts.join(contexts, "context").join(follows, "word")
    seen = F.log2(1 + (F.col("n") - held) / (F.col("kept") * F.col("p"))).cast("float")
    terms = joined.select("context", "word", "n", seen.alias("term")).unionAll(single)
    return terms, float(np.log2(unknown))


def _deal(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, slice]]:
    """The part of the sorted ``keys`` that belongs to each bucket."""
    ends = np.searchsorted(keys, (np.arange(buckets + 1, dtype=np.uint64) << np.uint64(KEY_BITS)) // np.uint64(buckets))
    for bucket, (start, end) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())):
        if start < end:
            yield bucket, slice(start, end)


def _steps(keys: np.ndarray) -> bytes:
    return deflate(np.diff(keys, prepend=np.uint64(0)))


def _look_up(keys: np.ndarray, known: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the keys are known, and the terms of those."""
    at = np.searchsorted(known, keys)
    at[at == len(known)] = 0
    hit = known[at] == keys if len(known) else np.zeros(len(keys), bool)
    return hit, terms[at[hit]]


def _pack_terms(buckets: int, often: int):
    """Keys and terms of each bucket; those with a count of ``often`` or more in bucket -1."""

    def pack(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        context, word = (table.column(name).to_numpy().view(np.uint32) for name in ("context", "word"))
        keys = _keys(_pairs(context, word))
        order = np.argsort(keys)
        keys, terms = keys[order], table.column("term").to_numpy()[order].astype(np.float16)
        frequent = table.column("n").to_numpy()[order] >= often
        rows = [(-1, keys[frequent], terms[frequent])] if frequent.any() else []
        keys, terms = keys[~frequent], terms[~frequent]
        rows += [(bucket, keys[part], terms[part]) for bucket, part in _deal(keys, buckets)]
        for bucket, own, values in rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array([bucket], pa.int32()), pa.array([-1], pa.int64()), pa.array([_steps(own)]), pa.array([deflate(values)])],
                names=["bucket", "block", "keys", "data"],
            )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= TERMS_PACKED:
                yield from pack(held)
                held, size = [], 0
        if size:
            yield from pack(held)

    return run


def _unpack_terms(rows: Iterable) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys and their terms."""
    keys, terms = [np.zeros(0, np.uint64)], [np.zeros(0, np.float16)]
    for row in rows:
        keys.append(np.cumsum(inflate(row["keys"], "u8"), dtype=np.uint64))
        terms.append(inflate(row["data"], "f2"))
    known = np.concatenate(keys)
    order = np.argsort(known)
    return known[order], np.concatenate(terms)[order].astype(np.float32)


def _buckets(spark: SparkSession) -> int:
    return min(shuffle_partitions(spark), MOST_BUCKETS)


def _frequent_count(counts: DataFrame) -> int:
    """The least count that ``FREQUENT_KEPT`` pairs at most reach."""
    kept, least = 0, 1 << 62
    for n, pairs in counts.groupBy("n").count().orderBy(F.desc("n")).collect():
        kept += pairs
        if kept > FREQUENT_KEPT:
            break
        least = n
    return least


def train(texts: DataFrame) -> Model | None:
    """The model of the column ``text``; None without any words."""
    spark = texts.sparkSession
    scratch = Scratch(spark, "word-pairs")
    counts = scratch.keep(
        bounded_batches(texts)
        .select(F.lit(0).alias("key"), "text")
        .mapInArrow(_count, "context int, word int, n long")
        .groupBy("context", "word")
        .agg(F.sum("n").alias("n"))
    )
    release_shuffles(spark)
    weighed = weigh(counts, scratch.keep)
    if weighed is None:
        scratch.remove()
        return None
    terms, unknown = weighed
    packed = terms.mapInArrow(
        _pack_terms(_buckets(spark), _frequent_count(counts)), "bucket int, block long, keys binary, data binary"
    )
    # A table, as Spark may hold on to a checkpoint's shuffle files until the next one.
    packed = stored(packed, "word-pair-terms")
    # Spark keeps the shuffle files of tables that are still named here.
    del counts, weighed, terms
    scratch.remove()
    often = _unpack_terms(packed.where("bucket < 0").collect())
    return Model(packed.where("bucket >= 0"), often, unknown)


def _pack_texts(buckets: int, often, schema: pa.Schema):
    """For every block of texts: a row with their numbers of words and the sums of
    frequent terms, and rows with the other words and pairs of each bucket."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, terms = often.value
        for number, (places, texts) in enumerate(text_blocks(batches, LOOKED_UP_CHARS)):
            block = TaskContext.get().partitionId() << 32 | number
            words, lengths = _sequence(texts)
            keys = np.concatenate([_keys(_pairs(words[:-1], words[1:])), _keys(_pairs(words[1:], ALONE))])
            docs = np.tile(np.repeat(np.arange(len(texts), dtype=np.uint32), lengths + 1), 2)
            order = np.argsort(keys)
            keys, docs = keys[order], docs[order]
            hit, found = _look_up(keys, known, terms)
            sums = np.bincount(docs[hit], found, len(texts))
            keys, docs = keys[~hit], docs[~hit]
            row = {
                "bucket": block % buckets,
                "block": block,
                "data": sums.astype(np.float32).tobytes(),
                "places": places,
                "words": lengths,
            }
            yield pa.RecordBatch.from_pylist([row], schema)
            for bucket, part in _deal(keys, buckets):
                row = {"bucket": bucket, "block": block, "keys": _steps(keys[part]), "data": deflate(docs[part])}
                yield pa.RecordBatch.from_pylist([row], schema)

    return run


def _add_terms(schema: pa.Schema):
    """Sum up the terms of each text.  The terms of a bucket come before its texts."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, parts, known, terms = None, [], None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["bucket"] != bucket:
                    bucket, parts, known = row["bucket"], [], None
                if row["keys"] is not None:
                    if row["block"] < 0:
                        parts.append(row)
                        continue
                    if known is None:
                        known, terms = _unpack_terms(parts)
                        parts = []
                    keys = np.cumsum(inflate(row["keys"], "u8"), dtype=np.uint64)
                    hit, found = _look_up(keys, known, terms)
                    sums = np.bincount(inflate(row["data"], "u4")[hit], found)
                    row |= {"keys": None, "data": sums.astype(np.float32).tobytes()}
                yield pa.RecordBatch.from_pylist([row], schema)

    return run


def _total(schema: pa.Schema, unknown: float):
    def run(table: pa.Table) -> pa.Table:
        rows = table.select(["data", "places", "words"]).to_pylist()
        (texts,) = (row for row in rows if row["places"] is not None)
        words = np.array(texts["words"], np.int64)
        logs = (words + 1) * unknown
        for row in rows:
            sums = np.frombuffer(row["data"], np.float32)
            logs[: len(sums)] += sums
        return pa.table([pa.array(texts["places"], schema.field(0).type), pa.array(words), pa.array(-logs)], schema=schema)

    return run


def surprise(docs: DataFrame, model: Model, key: str, text: str = "text") -> DataFrame:
    """(``key``, words, bits) for each row of ``docs``: how many words its text has, and
    how many bits of surprise they and the text's end are under the model."""
    spark, kind = docs.sparkSession, docs.schema[key].dataType
    packed = T.StructType(
        [
            T.StructField("bucket", T.IntegerType()),
            T.StructField("block", T.LongType()),
            T.StructField("keys", T.BinaryType()),
            T.StructField("data", T.BinaryType()),
            T.StructField("places", T.ArrayType(kind)),
            T.StructField("words", T.ArrayType(T.LongType())),
        ]
    )
    arrow = to_arrow_schema(packed)
    buckets, often = _buckets(spark), spark.sparkContext.broadcast(model.often)
    texts = bounded_batches(docs).select(F.col(key), F.col(text)).mapInArrow(_pack_texts(buckets, often, arrow), packed)
    result = T.StructType(
        [T.StructField(key, kind), T.StructField("words", T.LongType()), T.StructField("bits", T.DoubleType())]
    )
    return (
        texts.unionByName(model.terms, allowMissingColumns=True)
        .repartition(buckets, "bucket")
        .sortWithinPartitions("bucket", "block")
        .mapInArrow(_add_terms(arrow), packed)
        .groupBy("block")
        .applyInArrow(_total(to_arrow_schema(result), model.unknown), result)
    )


def classify(docs: DataFrame, labels: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """Judge every document against the trusted ones.

    ``docs`` has doc_id, lang and text.  Trusted are the documents that
    ``labels`` gives quality 1 and not toxic 1.  Returns doc_id, lang,
    perplexity, threshold and keep for each row of ``docs``.  Documents in a
    language (null counts as one) without trusted text to train on and to hold
    out are kept with a null threshold, as nothing tells their good texts from
    bad ones.  What has no words is kept too, and has no perplexity.
    """
    trusted = labels.where("quality = 1 and coalesce(toxic, 0) <> 1")
    trusted = trusted.select("doc_id", F.lit(True).alias("trusted")).where("doc_id is not null").distinct()
    flagged = docs.select("doc_id", "lang", "text").join(broadcast_if_small(trusted), "doc_id", "left")
    calibrates = F.col("trusted") & (F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0)
    flagged = flagged.withColumn("calibrates", calibrates)
    model = train(flagged.where("trusted and not calibrates"))
    if model is None:
        unjudged = F.lit(None).cast("double")
        return docs.select("doc_id", "lang", unjudged.alias("perplexity"), unjudged.alias("threshold"), F.lit(True).alias("keep"))
    placed = flagged.select(F.struct("doc_id", "lang", "trusted", "calibrates").alias("place"), "text")
    scored = stored(surprise(placed, model, "place").select("place.*", "words", "bits"), "surprise")
    release_shuffles(docs.sparkSession)
    held_out = F.col("calibrates") & (F.col("words") > 0)
    mean = F.try_divide(F.sum(F.when(held_out, F.col("bits"))), F.sum(F.when(held_out, F.col("words"))))
    usual = scored.groupBy(F.col("lang").alias("own_lang")).agg(mean.alias("usual"))
    same_lang = F.col("lang").eqNullSafe(F.col("own_lang"))
    typical = F.coalesce("usual", F.col("bits") / F.col("words"))
    bits = (F.col("bits") + PRIOR_WORDS * typical) / (F.col("words") + PRIOR_WORDS)
    scored = scored.join(F.broadcast(usual), same_lang, "left").drop("own_lang")
    scored = scored.withColumn("perplexity", F.when(F.col("words") > 0, F.pow(F.lit(2.0), bits)))
    sample = F.when(F.col("calibrates"), F.col("perplexity"))
    slack = F.pow(F.lit(2.0), F.try_divide(F.lit(UNCERTAIN_BITS), F.sqrt(F.count(sample))))
    limit = MARGIN * slack * F.percentile_approx(sample, quantile, 10_000)
    # A threshold needs texts of the language on both sides: to train on and to hold out.
    thresholds = (
        scored.where("trusted")
        .groupBy(F.col("lang").alias("own_lang"))
        .agg(F.when(F.count_if(~F.col("calibrates")) > 0, limit).alias("threshold"))
    )
    return scored.join(F.broadcast(thresholds), same_lang, "left").select(
        "doc_id",
        "lang",
        "perplexity",
        "threshold",
        F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True)).alias("keep"),
    )
