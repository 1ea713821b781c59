"""Names and their misspellings against a comparison of every word with every name."""

import os
import re
import string

import pytest
from pyspark.sql import functions as F

from stancewatch import jobs, schemas
from stancewatch.operators import names

SPACE = " \t\n\r\f\x0b"


def words(text):
    pieces = re.split(f"[{SPACE}]+", text.lower())
    return {piece.strip(string.punctuation) for piece in pieces} - {""}


def ordered_words(text):
    return [w for w in (piece.strip(string.punctuation) for piece in re.split(f"[{SPACE}]+", text.lower())) if w]


def near(a, b):
    """Whether one edit turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def canonical(watchlist, stored):
    ranks = {}
    for rank, value in [*watchlist, *((float("inf"), value) for value in stored)]:
        if value is not None:
            ranks[value] = min(rank, ranks.get(value, float("inf")))
    best = {}
    key = {value: re.sub(f"[{SPACE}]+", " ", value.strip(SPACE).lower()) for value in ranks}
    for value in sorted(ranks, key=lambda value: (ranks[value], value)):
        best.setdefault(key[value], value.strip(SPACE))
    return {value: best[key[value]] for value in ranks}


def meaning(vocabulary, named):
    surnames = {}
    for name in set(named.values()):
        if ordered_words(name):
            surnames.setdefault(ordered_words(name)[-1], set()).add(name)
    found = {}
    for word in vocabulary - set(named):
        bare = word.removesuffix("'s")
        fits = surnames.get(bare) or {n for s, all_ in surnames.items() if len(s) >= 5 and near(bare, s) for n in all_}
        if len(fits) == 1:
            found[word] = next(iter(fits))
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_aliases_and_missed_mentions(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    posts = spark.read.parquet(f"{d}/posts.parquet").select("candidate", "text").collect()
    watchlist = spark.read.parquet(f"{d}/watchlist.parquet").collect()
    named = canonical([(row.query_rank, row.candidate) for row in watchlist], [row.candidate for row in posts])
    expected = named | meaning(set().union(*(words(row.text) for row in posts if row.text)), named)
    found = jobs.candidate_aliases(spark, d).collect()
    assert {row.variant: row.canonical for row in found} == expected and len(found) == len(expected)
    assert len(expected) > len(named)

    texts = {}
    for row in spark.read.parquet(f"{d}/raw_posts.parquet").select("post_id", "title", "selftext").collect():
        texts.setdefault(row.post_id, []).append(words(f"{row.title or ''} {row.selftext or ''}"))
    known = named | meaning(set().union(*(own for landings in texts.values() for own in landings)), named)
    missed = {}
    for post, landings in texts.items():
        hits = {
            named[row.candidate]
            for row in watchlist
            if row.query and words(row.query) and any(words(row.query) <= own for own in landings)
        }
        for word in set().union(*landings) & set(known):
            if known[word] not in hits:
                missed.setdefault((post, known[word]), set()).add(word)
    found = jobs.missed_mentions(spark, d).collect()
    assert {(row.post_id, row.candidate): row.variants for row in found} == {key: sorted(own) for key, own in missed.items()}
    assert len(found) == len(missed) > 0


def test_made_up_names(spark):
    watchlist = spark.createDataFrame(
        [(3, "Li  Ng", "x"), (1, " li ng\t", "x"), (2, "Amy Stone", None), (4, "Bo Stone", "x"), (5, "Cy Storne", "x"), (6, "!!", "x"), (7, "ostrov", "x")],
        schemas.WATCHLIST,
    )
    text = "Ng ngs STONE stones storne storne's ostrov ostro ostrow's os " + "x" * 5000
    posts = spark.createDataFrame([("p", text, "Ana Núñez"), ("q", None, "ANA NÚÑEZ"), ("r", "nunez núñes", None)], "pk string, text string, candidate string")
    found = {row.variant: row.canonical for row in names.candidate_aliases(watchlist, posts).collect()}
    assert found == {
        "Li  Ng": "li ng",
        " li ng\t": "li ng",
        "Amy Stone": "Amy Stone",
        "Bo Stone": "Bo Stone",
        "Cy Storne": "Cy Storne",
        "!!": "!!",
        "ostrov": "ostrov",
        "Ana Núñez": "ANA NÚÑEZ",
        "ANA NÚÑEZ": "ANA NÚÑEZ",
        "ng": "li ng",
        "storne": "Cy Storne",
        "storne's": "Cy Storne",
        "ostro": "ostrov",
        "ostrow's": "ostrov",
        "núñes": "ANA NÚÑEZ",
    }
    nothing = posts.where(F.lit(False))
    assert names.candidate_aliases(watchlist.limit(0), nothing).count() == 0
