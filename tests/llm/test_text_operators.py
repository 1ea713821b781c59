"""Operators on texts against their libraries, brute force and round trips.
All texts are made up for the tests."""

import hashlib
import itertools
import os
import textwrap
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stancewatch.llm import bpe, chat, licenses, mixing, ngram_join, quality, queries, token_counts
from stancewatch.llm.common import text_blocks

ODD = [None, "", " ", "  a   b \n\n c  ", "x\x1cy !\x1c! \x85 z　　k", "it's  we'll\t\tok   ", "日本語 ½ 👩‍👩‍👧", "<|endoftext|> x", "word " * 3000, "word " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, repeated rows, a null id and columns that operators use themselves."""
    rows = [*enumerate(ODD), (3, ODD[3]), (None, "no id")]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"size": F.lit("x"), "block": F.lit(1), "lang": F.when(F.col("doc_id") % 2 == 0, "en"), "source": F.when(F.col("doc_id") > 2, "s")}
    )


def test_bpe_equals_the_library_and_decodes(spark, docs):
    ranks = queries.ranks()
    found = bpe.decode(bpe.encode(docs, ranks), ranks).collect()
    encode = bpe._encoding(ranks).encode_ordinary
    expected = [(row.doc_id, encode(row.text or ""), (row.text or "").encode()) for row in docs.collect()]
    assert sorted(map(str, expected)) == sorted(str((r.doc_id, r.token_ids, bytes(r.decoded))) for r in found)
    assert bpe.encode(docs.limit(0), ranks).count() == 0


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_token_counts_equal_the_library(docs, byte_fallback):
    from tokenizers import Tokenizer, models

    read = token_counts.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECES))
    vocabulary = token_counts.Vocabulary(read.pieces, byte_fallback)
    extra = [(f"<0x{i:02X}>", 0.0) for i in range(256)] if byte_fallback else []
    library = Tokenizer(models.Unigram([("<unk>", min(s for _, s in read.pieces)), *read.pieces, *extra], 0, byte_fallback))
    for row in token_counts.count_tokens(docs, vocabulary).collect():
        expected = len(library.encode("▁" + row.text.replace(" ", "▁")).ids) if row.text else 0
        assert row.n_tokens == expected


def test_jaccard_join_equals_brute_force(spark, docs):
    words = [f"w{i}" for i in range(60)]
    near = [" ".join(words[:i] + ["new"] + words[i:]) for i in range(0, 60, 7)] + [" ".join(words[20:]), "one two", "ONE  two"]
    made = spark.createDataFrame(list(enumerate(near, 100)), "doc_id long, text string")
    rows = docs.select("doc_id", "text").unionAll(made)
    sets = {r.doc_id: set(ngram_join.shingles(r.text).tolist()) for r in rows.collect() if r.doc_id is not None}
    label = {doc: doc for doc in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = {doc: low if own == high else own for doc, own in label.items()}
    found = ngram_join.jaccard_join(rows).collect()
    assert len(found) == rows.count()
    assert all(r.component_id == label.get(r.doc_id) for r in found)
    assert all(r.n_shingles == len(sets[r.doc_id]) for r in found if r.doc_id is not None)


def test_shared_shingles_keep_all_their_documents(spark):
    signed = spark.createDataFrame(
        [(1, 9, [5, 6], [8]), (2, 9, [5], [8]), (2, 9, [7, 7], []), (3, 9, [], [8])],
        "doc_id long, n_shingles long, rare array<long>, common array<long>",
    )
    met = ngram_join._meetings(signed)
    found = {(r.gram, r.doc, r.n, r.low, r.high) for r in met.collect()}
    assert found == {(5, 1, 2, 1, 2), (5, 2, 2, 1, 2), *((8, doc, 3, 1, 3) for doc in (1, 2, 3))}


def test_jaccard_join_removes_signatures_before_it_compares_sets(spark, docs, monkeypatch):
    left = []
    compare = ngram_join._linked

    def linked(*args):
        folders = os.listdir(spark.conf.get("spark.checkpoint.dir"))
        left.extend(name for name in folders if name.startswith("ngram-signatures"))
        return compare(*args)

    removed = []
    remove = ngram_join.Scratch.remove
    monkeypatch.setattr(ngram_join.Scratch, "remove", lambda self: (removed.append(self.folder), remove(self)))
    monkeypatch.setattr(ngram_join, "_linked", linked)
    assert ngram_join.jaccard_join(docs.select("doc_id", "text")).count() == docs.count()
    assert any("ngram-signatures" in folder for folder in removed) and not left


def test_mix_meets_its_targets(docs):
    rows = mixing.mix(docs).collect()
    assert len(rows) == docs.count()
    assert all(r.taken <= 2 * r["size"] for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r["size"] for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.5
    positions = [p for r in rows for p in r.positions]
    assert all(0 <= p <= 1 for p in positions)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_encoding_keeps_the_training_order(spark, tmp_path):
    rows = [(i, f"s{i % 3}", f"text number {i}") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "").collect()
    spark.createDataFrame(mixed).repartition(6).write.parquet(f"{tmp_path}/mixed")
    found = corpus_pipeline.encode(spark, spark.read.parquet(f"{tmp_path}/mixed"), "").collect()
    assert [r.doc_id for r in found] == [r.doc_id for r in mixed]
    assert [r.position for r in found] == sorted(r.position for r in found)


def test_chat_reads_back_and_learns_only_answers(spark):
    turns = [(1, 0, "user", "a<|im_end|>\\<|b"), (1, 1, "assistant", "x\\<\\|y\n"), (2, 0, "as\nk<|", None), (3, None, None, "z"), (3, None, None, "z")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = chat.format_conversations(table).withColumn("back", chat.read_turns(F.col("formatted"))).collect()
    read = {r.conv_id: [tuple(t) for t in r.back] for r in found}
    assert read == {1: [t[2:] for t in turns[:2]], 2: [("as\nk<|", "")], 3: [("", "z")] * 2}
    assert {r.conv_id: r.valid for r in found} == {1: True, 2: False, 3: False}
    digest = queries.chat_digests(table).where("conv_id = 1").first()
    assert digest.loss_sha256 == hashlib.sha256("x\\<\\|y\n".encode()).hexdigest()


def test_licenses_are_found_and_other_texts_left_alone(spark, docs):
    notice = "Some words.\nThis work is licensed under the GNU General Public License, version 3. More words."
    rows = docs.select("doc_id", "text").unionAll(spark.createDataFrame([(50, notice), (51, "The licence of this work is a matter of taste.")], "doc_id long, text string"))
    found = licenses.scan_licenses(rows, licenses.templates(spark)).collect()
    assert [(r.doc_id, r.license, r.score) for r in found] == [(50, "GPL-3.0-only", 1.0)]


@pytest.mark.parametrize("width, mark", [(70, ""), (80, " * "), (76, "# ")])
def test_wrapped_licence_texts_are_found(spark, width, mark):
    texts = [text for name, text in licenses.TEMPLATES if name in ("MIT", "ISC", "GPL-3.0-or-later") and len(text) > 150]
    wrapped = ["\n".join(mark + line for line in ["Made-up title", "", *textwrap.wrap(text, width), "", "x = 1"]) for text in texts]
    rows = spark.createDataFrame(list(enumerate(wrapped)), "doc_id long, text string")
    found = licenses.scan_licenses(rows, licenses.templates(spark)).collect()
    assert {(r.doc_id, r.license) for r in found} == {(0, "GPL-3.0-or-later"), (1, "MIT"), (2, "ISC")}


def test_common_licences_are_told_apart(spark):
    gnu = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    texts = {
        "GPL-3.0-or-later": gnu.format("General Public License"),
        "AGPL-3.0-or-later": gnu.format("Affero General Public License"),
        "GPL-2.0-or-later": gnu.format("General Public License").replace("version 3", "version 2"),
        "LGPL-3.0-or-later": gnu.format("Lesser General Public License"),
        "BSD-2-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Apache-2.0": "Subject to the terms and conditions of this License, each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce, prepare Derivative Works of, publicly display, publicly perform, sublicense, and distribute the Work and such Derivative Works in Source or Object form.",
    }
    rows = spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")
    found = licenses.scan_licenses(rows, licenses.templates(spark)).collect()
    assert sorted((r.doc_id, r.license) for r in found) == list(enumerate(texts))


def test_quality_separates_held_out_documents(spark, sf001, docs):
    texts, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    held_out = labels.where("doc_id % 2 = 1 and toxic = 0")
    judged = quality.classify(texts, labels.where("doc_id % 2 = 0")).join(held_out, "doc_id")
    kept = {r.quality: r.share for r in judged.groupBy("quality").agg(F.avg(F.col("keep").cast("int")).alias("share")).collect()}
    assert kept[1] > 0.97 and kept[0] < 0.2
    odd = quality.classify(docs, labels.limit(0))
    assert odd.where("keep").count() == docs.count()


def test_languages_without_trusted_text_are_kept(spark, sf001):
    texts, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    japanese = "今日は朝から雨が降っていたので、家で本を読みながら静かに過ごしました。" * 20
    russian = "Сегодня утром шёл дождь, поэтому мы остались дома и читали книги. " * 20
    made = spark.createDataFrame([(-1, "ja", japanese), (-2, "ru", russian)], "doc_id long, lang string, text string")
    judged = quality.classify(texts.select("doc_id", "lang", "text").unionAll(made), labels).where("doc_id < 0")
    assert [(r.threshold, r.keep) for r in judged.collect()] == [(None, True)] * 2


def test_bitmaps_never_hide_a_link():
    rng = np.random.default_rng(1)
    for size_a, size_b in [(1, 1), (7, 40), (300, 350), (5_000, 4_100), (0, 3)]:
        shared = rng.integers(-(2**63), 2**63 - 1, min(size_a, size_b))
        a, b = (
            np.unique(np.append(shared, rng.integers(-(2**63), 2**63 - 1, size - len(shared))))
            for size in (size_a, size_b)
        )
        apart = len(np.setxor1d(a, b))
        assert ngram_join.differing_bits(ngram_join.long_bitmap(a), ngram_join.long_bitmap(b)) <= apart
        tile = pa.table(
            {
                "label": [0, 1],
                "block": [0, 0],
                "size": [len(a), len(b)],
                "bits": [ngram_join.bitmap(a), ngram_join.bitmap(b)],
            }
        )
        similar = 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b))
        assert len(ngram_join._partners(tile, 80)[0]) >= similar


def test_tiles_tell_large_sets_apart():
    """Bitmaps of a fixed length are full for large sets, so all pairs of a tile would be compared."""
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.integers(-(2**63), 2**63 - 1, size)) for size in rng.integers(20_000, 24_000, 30)]
    sets.append(np.unique(np.append(sets[3][200:], rng.integers(-(2**63), 2**63 - 1, 100))))
    signs = [ngram_join.short_bitmap(own) for own in sets]
    docs = np.arange(len(sets))
    tile = pa.table({"label": docs, "block": docs * 0, "size": [len(own) for own in sets], "bits": signs})
    a, b = ngram_join._partners(tile, 80)
    assert [sorted(pair) for pair in zip(a.tolist(), b.tolist())] == [[3, 30]]


def test_quality_equals_plain_kneser_ney(spark):
    """On made-up texts, against the textbook formulas."""
    rng = np.random.default_rng(5)
    kinds = [f"w{i}" for i in range(60)]
    texts = [" ".join(kinds[min(int(k), 59)] for k in rng.exponential(9, 40)) + "." for _ in range(60)]

    def split(text):
        words = quality.WORD.findall(text or "")
        return ["", *("again" if a == b == c else c for a, b, c in zip(["", "", *words], ["", *words], words)), ""]

    pairs = Counter(pair for text in texts for pair in itertools.pairwise(word for word in split(text) if word != "again"))

    def discounts(counts):
        n = [sum(c == k for c in counts) for k in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1])
        return [0, *(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0), k) for k in (1, 2, 3))]

    left = Counter(word for _, word in pairs)
    by = discounts(pairs.values())
    own = discounts(left.values()) if all(k in left.values() for k in range(1, 5)) else [0, *quality.DEFAULT_DISCOUNTS]
    share = sum(own[min(n, 3)] for n in left.values()) / len(pairs)

    def probability(context, word):
        p = share / (len(left) + 1) + max(left[word] - own[min(left[word], 3)], 0) / len(pairs)
        after = [n for (first, _), n in pairs.items() if first == context]
        if not after:
            return p
        n, held = pairs[context, word], sum(by[min(n, 3)] for n in after)
        return (n - by[min(n, 3)] + held * p) / sum(after)

    asked = [*texts[:3], "w1 w0 never w3", "w59 w58 w57", "w1 w1 w1 w1 w2", "", None]
    docs = spark.createDataFrame(list(enumerate(asked)), "id int, text string")
    model = quality.train(spark.createDataFrame([(text,) for text in texts], "text string"))
    found = {row.id: row for row in quality.surprise(docs, model, "id").collect()}
    assert len(found) == len(asked)
    for i, text in enumerate(asked):
        words = split(text)
        bits = -sum(np.log2(probability(*pair)) for pair in itertools.pairwise(words))
        assert found[i].words == len(words) - 2
        assert found[i].bits == pytest.approx(bits, rel=2e-3)


def test_shuffled_words_are_rejected(spark):
    """Sentences made up for the test, in order and in random order."""
    rng = np.random.default_rng(6)
    parts = [["the", "a"], ["old", "small", "green"], ["river", "house", "garden"], ["lies", "stands"], ["near", "behind"], ["our", "their"], ["village", "school"]]
    texts = [" ".join(rng.choice(part) for _ in range(12) for part in parts) for _ in range(300)]
    mixed = [" ".join(rng.permutation(text.split())) for text in texts[:50]]
    docs = spark.createDataFrame(list(enumerate(texts + mixed)), "doc_id long, text string").withColumn("lang", F.lit("en"))
    labels = docs.where("doc_id < 300").select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    kept = {row.doc_id for row in quality.classify(docs, labels).where("keep").collect()}
    assert kept == set(range(300))


def test_quality_leaves_no_shuffle_behind_its_tables(spark):
    docs = spark.createDataFrame([(i, "en", f"made up text {i % 7} about things {i}") for i in range(40)], "doc_id long, lang string, text string")
    labels = docs.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    # Tables in files need nothing of the steps that made them.
    assert quality.train(docs).terms.inputFiles()
    assert quality.classify(docs, labels).inputFiles()


def test_text_blocks_are_bounded():
    batch = pa.RecordBatch.from_pydict({"id": list(range(6)), "text": ["abcd", None, "ab", "abcdefghijkl", "a", "b"]})
    blocks = [keys for keys, _ in text_blocks([batch], 6)]
    assert blocks == [[0, 1, 2], [3], [4, 5]]
