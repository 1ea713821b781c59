"""Written forms of candidates' names: one canonical name for all of them.

Misspelt surnames are found without comparing every word with every name.  Two words
are one inserted, deleted or replaced character apart only if they share a form: the
word itself or the word without one of its characters.  So all forms of the surnames
make a small lookup table, the forms of the distinct words are joined with it on
equality, and only the few pairs that meet are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stancewatch.functions.text import tokens
from stancewatch.operators.search import match_keywords
from stancewatch.session import broadcast_if_small, checkpoint_dir, small_lookup

# Shorter surnames are only recognised as written.
LEAST_LETTERS = 5
OUTER_SPACE = r"\A[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+\z"


def outer_trimmed(name: Column) -> Column:
    return F.regexp_replace(name, OUTER_SPACE, "")


def same_name(name: Column) -> Column:
    """What all spellings of one name share that differ in case or white space."""
    return F.regexp_replace(F.lower(outer_trimmed(name)), r"[ \t\n\r\f\x0B]+", " ")


def canonical_names(watchlist: DataFrame, posts: DataFrame) -> DataFrame:
    """Every candidate text (``variant``) and its canonical name: of the spellings of
    a name the one with the lowest watchlist rank, or without any the first by code
    point, minus outer white space."""
    listed = watchlist.select("candidate", "query_rank")
    stored = posts.select("candidate").distinct().withColumn("query_rank", F.lit(None).cast("long"))
    values = (
        listed.unionByName(stored)
        .where(F.col("candidate").isNotNull())
        .groupBy(F.col("candidate").alias("variant"))
        .agg(F.min("query_rank").alias("query_rank"))
        .withColumn("name", same_name(F.col("variant")))
    )
    first = F.min_by("variant", F.struct(F.col("query_rank").isNull(), "query_rank", "variant"))
    canonical = values.groupBy("name").agg(outer_trimmed(first).alias("canonical"))
    return small_lookup(values.join(canonical, "name").select("variant", "canonical"))


def _forms(word: Column) -> Column:
    """The word, and the word without each of its characters."""
    shorter = F.transform(
        F.sequence(F.lit(1), F.length(word)),
        lambda at: F.concat(F.substring(word, F.lit(1), at - 1), F.substring(word, at + 1, F.length(word))),
    )
    return F.array_distinct(F.concat(F.array(word), F.when(F.length(word) > 1, shorter).otherwise(F.array().cast("array<string>"))))


def surname_words(words: DataFrame, names: DataFrame) -> DataFrame:
    """The distinct ``word``s that mean the surname of exactly one canonical name.

    A final 's doesn't count.  Surnames of at least ``LEAST_LETTERS`` characters are
    also recognised with one character inserted, deleted or replaced, unless the word
    equals another surname.  Words that are themselves candidate texts are left out."""
    surnames = names.select("canonical").distinct().withColumn("surname", F.try_element_at(tokens(F.col("canonical")), F.lit(-1)))
    surnames = small_lookup(surnames.where("surname is not null"))
    longest = surnames.agg(F.max(F.length("surname"))).first()[0] or 0
    bare = words.select("word", F.regexp_replace("word", r"'s\z", "").alias("bare"))
    bare = bare.where(F.length("bare").between(1, longest + 1)).distinct()
    near = F.when(F.length("surname") >= LEAST_LETTERS, _forms(F.col("surname"))).otherwise(F.array("surname"))
    lookup = broadcast_if_small(surnames.select("canonical", "surname", F.explode(near).alias("form")))
    pairs = bare.select("word", "bare", F.explode(_forms(F.col("bare"))).alias("form")).join(lookup, "form")
    distance = F.levenshtein("bare", "surname")
    pairs = pairs.withColumn("distance", distance)
    pairs = pairs.where((F.col("distance") == 0) | ((F.col("distance") == 1) & (F.length("surname") >= LEAST_LETTERS)))
    closest = (
        pairs.groupBy("word", "distance")
        .agg(F.collect_set("canonical").alias("names"))
        .groupBy("word")
        .agg(F.min_by("names", "distance").alias("names"))
    )
    fitting = closest.where(F.size("names") == 1).select(F.col("word").alias("variant"), F.col("names")[0].alias("canonical"))
    return fitting.join(broadcast_if_small(names.select("variant")), "variant", "left_anti")


def candidate_aliases(watchlist: DataFrame, posts: DataFrame) -> DataFrame:
    """Every written form of a candidate's name, ``variant``, with its ``canonical``
    name: the candidate texts of watchlist and posts as written, and the words of
    stored texts that mean a surname.  Accents count; case doesn't."""
    names = canonical_names(watchlist, posts)
    words = posts.select(F.explode(tokens(F.col("text"))).alias("word")).distinct()
    return names.unionByName(surname_words(words, names))


def missed_mentions(raw_posts: DataFrame, watchlist: DataFrame, posts: DataFrame) -> DataFrame:
    """Landed posts that name a candidate only in forms that no watchlist query of
    that candidate finds: ``post_id``, ``candidate`` (the canonical name) and the
    sorted ``variants`` that name it.  All landings of a post count as one text."""
    checkpoint_dir(raw_posts.sparkSession)
    names = canonical_names(watchlist, posts)
    text = F.concat_ws(" ", "title", "selftext")
    words = raw_posts.select("post_id", F.explode(F.array_distinct(tokens(text))).alias("word"))
    meaning = surname_words(words.select("word").distinct(), names).unionByName(names)
    named = words.join(small_lookup(meaning), F.col("word") == F.col("variant"))
    named = named.groupBy("post_id", F.col("canonical").alias("candidate")).agg(F.array_sort(F.collect_set("word")).alias("variants"))
    found = match_keywords(raw_posts, watchlist).join(names, F.col("candidate") == F.col("variant"))
    return named.join(found.select("post_id", F.col("canonical").alias("candidate")), ["post_id", "candidate"], "left_anti")
