"""Licence notices and licence texts, found by their word pairs.

Texts and templates are compared sentence by sentence, by the Dice coefficient
of their word bigrams.  A sentence that is much shorter or longer than all
templates cannot reach the threshold, so it is dropped before any bigram is
made; the others meet the templates of about their size in a join on bigrams.
A line break does not end a sentence, as licence texts are usually wrapped.
"""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stancewatch.llm.common import materialize
from stancewatch.session import broadcast_if_small

THRESHOLD = 0.8
# Bigrams that a template needs: what a "v. 2.0." leaves after its first stop tells nothing.
LEAST = 3
# Words that most texts have, and that tell least about them.
FREQUENT = frozenset("a all and any as by for from in is it may not of on or that the this to under with work you".split())

# Notices and texts as their licences word them, by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
]
# Further notices, and the sentences of full texts that no other licence shares.
with open(Path(__file__).with_name("licence_sentences.tsv"), encoding="utf-8") as lines:
    TEMPLATES += [tuple(line.rstrip("\n").split("\t")) for line in lines]


def templates(spark: SparkSession, texts: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """(template, license, text) for a list of licence identifiers and texts."""
    rows = [(number, *template) for number, template in enumerate(texts)]
    return spark.createDataFrame(rows, "template int, license string, text string")


def _sentences(text: Column) -> Column:
    """Sentences end at a full stop or a line without words, so comment marks at
    the beginning of lines don't part them."""
    return F.split(text, r"(?<=[.!?])\s+|\n[^\p{L}\p{N}\n]*+\n\s*")


def _passages(text: Column) -> Column:
    """The sentences of a text, and then its lines and clauses, as a notice may
    stand on a line of its own without a full stop."""
    return F.array_distinct(F.concat(_sentences(text), F.split(text, r"(?<=[.!?;])\s+|\n+")))


def _words(text: Column) -> Column:
    """Words in lower case; punctuation separates them."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _bigrams(words: Column) -> Column:
    """A hash of each pair of neighbouring words, once."""
    count = F.size(words) - 1
    pairs = F.zip_with(F.slice(words, F.lit(1), count), F.slice(words, F.lit(2), count), lambda a, b: F.xxhash64(a, b))
    return F.array_distinct(pairs)


def telltale_words(licences: DataFrame, ratio: float) -> list[str]:
    """Words of which every text that holds a sentence of ``licences`` has one.

    A passage that reaches the threshold shares at least a template's size divided
    by ``ratio`` bigrams with it.  Fewer than that are free of these words.
    """
    chosen: set[str] = set()
    for row in licences.select(F.explode(_sentences(F.col("text"))).alias("text")).select(_words(F.col("text")).alias("words")).collect():
        pairs = set(zip(row.words, row.words[1:]))
        free = {pair for pair in pairs if not chosen.intersection(pair)}
        for word in sorted(set(row.words), key=lambda w: (w in FREQUENT, -len(w), w)):
            if len(free) < (len(row.words) - 1) / ratio:
                break
            if any(word in pair for pair in free):
                chosen.add(word)
                free = {pair for pair in free if word not in pair}
    return sorted(chosen)


def _sentence_bigrams(texts: DataFrame, least: float, most: float, split: Callable[[Column], Column]) -> DataFrame:
    """The rows of ``texts`` for each part that ``split`` gives of ``least`` to ``most`` bigrams,
    with its number ``sentence``, its ``size`` and its ``bigrams``."""
    others = [name for name in texts.columns if name != "text"]
    return (
        texts.where("text is not null")
        .select(*others, F.posexplode(split(F.col("text"))).alias("sentence", "text"))
        .where(F.length("text") > 2 * least)
        .select(*others, "sentence", _words(F.col("text")).alias("words"))
        .withColumn("size", F.size("words") - 1)
        .where(F.col("size").between(max(least, 1), most))
        .withColumn("bigrams", _bigrams(F.col("words")))
        .drop("words")
    )


def scan_licenses(docs: DataFrame, licences: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The licences that documents hold: doc_id, license, score, passage.

    ``docs`` has doc_id and text, ``licences`` has template, license and text.
    A repeated bigram counts towards the size of a sentence each time, but
    matches once.  For each document and licence the best sentence is returned,
    and the first among equals.  A sentence counts only for the licences that it
    is most like, as notices of related licences differ in a word or two.  Null and empty texts and sentences of one word
    match nothing.  Rows that share a doc_id are one document.
    """
    shapes = materialize(
        _sentence_bigrams(licences, LEAST, float("inf"), _sentences).select(
            F.col("template"),
            "license",
            F.col("sentence").alias("part"),
            F.col("size").alias("template_size"),
            F.explode("bigrams").alias("bigram"),
        )
    )
    ratio = (2 - threshold) / threshold
    telltale = r"(?<![\p{L}\p{N}])(?:" + "|".join(telltale_words(licences, ratio)) + r")(?![\p{L}\p{N}])"
    bounds = shapes.agg(F.min("template_size"), F.max("template_size")).first()
    found = (
        _sentence_bigrams(
            docs.select("doc_id", "text").where(F.lower("text").rlike(telltale)),
            (bounds[0] or 0) / ratio,
            (bounds[1] or 0) * ratio,
            _passages,
        )
        .select("doc_id", "sentence", "size", F.explode("bigrams").alias("bigram"))
        .join(broadcast_if_small(shapes), "bigram")
        .where(F.col("size").between(F.col("template_size") / ratio, F.col("template_size") * ratio))
        .groupBy("doc_id", "sentence", "size", "template", "part", "license", "template_size")
        .agg(F.count("*").alias("shared"))
        .withColumn("score", 2 * F.col("shared") / (F.col("size") + F.col("template_size")))
        .where(F.col("score") >= threshold)
        .withColumn("highest", F.max("score").over(Window.partitionBy("doc_id", "sentence")))
        .where(F.col("score") == F.col("highest"))
        .groupBy(F.col("doc_id").alias("found_id"), "license")
        .agg(F.max(F.struct("score", (-F.col("sentence")).alias("back"))).alias("best"))
    )
    passage = F.get(_passages(F.col("text")), -F.col("best.back"))
    return (
        docs.select("doc_id", "text")
        .join(broadcast_if_small(materialize(found)), F.col("doc_id").eqNullSafe(F.col("found_id")))
        .select("doc_id", "license", "best.score", passage.alias("passage"))
        .where("passage is not null")
    )
