"""Byte-level BPE encoding and decoding of whole corpora.

A corpus repeats its words, so each distinct word is encoded once:

1. ``pack`` splits texts into words and turns every block of documents into
   its distinct words and, per document, the positions of the words as slots.
2. The words of all blocks are shuffled by their hash; a task encodes each of
   its distinct words once.
3. The ids join their block again and every text is put together by position.

Decoding looks each id up in the table of token bytes.
"""

from __future__ import annotations

import base64
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import tiktoken
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from stancewatch.llm.common import (
    bounded_batches,
    deflate,
    inflate,
    ranges,
    shuffle_partitions,
    text_blocks,
)

# How a text is split before merges apply, as published with the rank files.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# All characters that \s stands for in SPLIT.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# White space with the word after it.  No match of SPLIT reaches from one such
# word into the next, so words can be encoded apart from each other.
WORDS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
# Distinct words that a task remembers; beyond it, a word may be encoded again.
MEMO_WORDS = 1_000_000


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT, mergeable_ranks=parse_ranks(ranks), special_tokens={}
    )


def parse_ranks(ranks: bytes) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: base64 and id on each line."""
    return {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}


def read_ranks(path: str) -> bytes:
    """A rank file, read where the session runs; tasks get its bytes."""
    with open(path, "rb") as file:
        return file.read()


def _pack(buckets: int, schema: pa.Schema):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in text_blocks(batches):
            slots: dict[str, int] = defaultdict(count().__next__)
            found = [np.fromiter(map(slots.__getitem__, WORDS.findall(text)), np.uint32) for text in texts]
            sequence = np.concatenate(found)
            words = [word.encode() for word in slots]
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
            digest = xxhash.xxh64(sequence.tobytes())
            digest.update(hashes.tobytes())
            block = digest.intdigest() >> 1
            rows = [
                {
                    "block": block,
                    "bucket": -1,
                    "slots": deflate(sequence),
                    "keys": keys,
                    "lengths": [len(words) for words in found],
                }
            ]
            own = (hashes % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(own, kind="stable")
            for part in np.split(order, np.flatnonzero(np.diff(own[order])) + 1):
                if len(part):
                    picked = [words[i] for i in part]
                    lengths = np.fromiter(map(len, picked), np.uint32, len(picked))
                    rows.append(
                        {
                            "block": block,
                            "bucket": int(own[part[0]]),
                            "slots": deflate(part.astype(np.uint32)),
                            "sizes": deflate(lengths),
                            "data": zstandard.compress(b"".join(picked), 3),
                        }
                    )
            yield pa.RecordBatch.from_pylist(rows, schema)

    return run


def _encode_words(ranks, schema: pa.Schema):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoding(ranks.value).encode_ordinary
        memo: dict[bytes, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.cumsum(inflate(row["sizes"], "u4")).tolist()
                data, start, ids = zstandard.decompress(row["data"]), 0, []
                if len(memo) > MEMO_WORDS:
                    memo.clear()
                for end in ends:
                    word = data[start:end]
                    start = end
                    if (own := memo.get(word)) is None:
                        own = memo[word] = np.array(encode(word.decode()), np.uint32).tobytes()
                    ids.append(own)
                lengths = np.fromiter(map(len, ids), np.uint32, len(ids)) // 4
                row |= {
                    "sizes": deflate(lengths),
                    "data": deflate(np.frombuffer(b"".join(ids), np.uint32)),
                }
                yield pa.RecordBatch.from_pylist([row], schema)

    return run


def _assemble(schema: pa.Schema):
    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        texts = [row for row in rows if row["bucket"] < 0]
        words = [row for row in rows if row["bucket"] >= 0]
        if bool(words) != any(sum(row["lengths"]) for row in texts):
            raise RuntimeError("the documents were not read the same way twice")
        slots = [inflate(row["slots"], "u4") for row in words]
        sizes = [inflate(row["sizes"], "u4").astype(np.int64) for row in words]
        ids = [inflate(row["data"], "u4").astype(np.int32) for row in words]
        n = sum(map(len, slots))
        length, start, at = np.zeros(n, np.int64), np.zeros(n, np.int64), 0
        for own, size, values in zip(slots, sizes, ids):
            length[own] = size
            start[own] = at + np.cumsum(size) - size
            at += len(values)
        flat = np.concatenate([*ids, np.zeros(0, np.int32)])
        out = []
        for row in texts:
            sequence = inflate(row["slots"], "u4")
            tokens = flat[ranges(start[sequence], length[sequence])]
            ends = np.cumsum([0, *row["lengths"]])
            total = np.concatenate([[0], np.cumsum(length[sequence])])
            lists = pa.ListArray.from_arrays(pa.array(total[ends], pa.int32()), pa.array(tokens))
            out.append(pa.table([pa.array(row["keys"], schema.field(0).type), lists], schema=schema))
        return pa.concat_tables(out)

    return run


def encode(docs: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every text, as ``encode_ordinary`` of the tiktoken library.

    Returns one row (``key``, token_ids array<int>) for each row of ``docs``.
    A null or empty text has no tokens.  Other columns play no part, and keys
    may repeat or be null.  Strings of special tokens are ordinary text.

    ``docs`` is read twice, once for its words and once for their order, which
    costs less than storing the order twice.  It has to give its rows in the same
    order both times, as files do; a difference makes the job fail.
    """
    spark = docs.sparkSession
    kind = docs.schema[key].dataType
    packed_type = T.StructType(
        [
            T.StructField("block", T.LongType()),
            T.StructField("bucket", T.IntegerType()),
            T.StructField("slots", T.BinaryType()),
            T.StructField("sizes", T.BinaryType()),
            T.StructField("data", T.BinaryType()),
            T.StructField("keys", T.ArrayType(kind)),
            T.StructField("lengths", T.ArrayType(T.IntegerType())),
        ]
    )
    arrow = to_arrow_schema(packed_type)
    buckets = shuffle_partitions(spark)
    packed = bounded_batches(docs).select(F.col(key), F.col(text)).mapInArrow(_pack(buckets, arrow), packed_type)
    words = (
        packed.where("bucket >= 0")
        .repartition(buckets, "bucket")
        .mapInArrow(_encode_words(spark.sparkContext.broadcast(ranks), arrow), packed_type)
    )
    result = T.StructType([T.StructField(key, kind), T.StructField("token_ids", T.ArrayType(T.IntegerType()))])
    return (
        packed.where("bucket < 0")
        .unionAll(words)
        .groupBy("block")
        .applyInArrow(_assemble(to_arrow_schema(result)), result)
    )


def decode(tokens: DataFrame, ranks: bytes, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the bytes that the token ids stand for.

    The table of token bytes has one row for each id of the vocabulary and is
    broadcast.  A null list gives null.  An id that the vocabulary lacks fails.
    """
    schema = T.StructType([*tokens.schema.fields, T.StructField("decoded", T.BinaryType())])
    shared = tokens.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = {i: token for token, i in parse_ranks(shared.value).items()}
        for batch in batches:
            lists = batch.column(ids)
            decoded = [
                None if own is None else b"".join(map(table.__getitem__, own))
                for own in (x.values.to_numpy().tolist() if x.is_valid else None for x in lists)
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(decoded, pa.binary())],
                names=[*batch.schema.names, "decoded"],
            )

    return tokens.mapInArrow(run, schema)
