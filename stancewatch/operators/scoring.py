"""Lexicon scoring of texts as Spark jobs.

Polarity is a VADER-style compound score in [-1, 1]; subjectivity is the
mean subjectivity of the lexicon words in the text, scaled by directly
preceding intensifiers, in [0, 1].  Both follow the published rule-based
methods (Hutto and Gilbert, ICWSM 2014; De Smedt and Daelemans, JMLR 2012)
with the constants below, over lexicon and modifier tables the caller
supplies.

Plan.  Each text is tokenized once; every token becomes a row carrying its
three previous tokens (built inside the token array, so no row copies the
array).  The rows meet the cleaned lexicon and modifier tables in broadcast
hash joins, which keep only tokens the lexicon knows, so what reaches the
per-text aggregation is a small fraction of the tokens, and Spark sums it
map-side before the shuffle.  Contributions are summed as exact decimals: the
sign test and the 0.5 cut downstream would otherwise turn float noise into
different rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stancewatch.functions.text import count_char, tokens
from stancewatch.session import broadcast_if_small, small_lookup

# Rule constants of the VADER-style score.
BOOST = Decimal("0.293")  # a booster adds, a dampener subtracts, this magnitude
DISTANCE_SCALES = (Decimal("1"), Decimal("0.95"), Decimal("0.9"))  # 1st, 2nd, 3rd previous token
NEGATION = Decimal("-0.74")  # a negator multiplies the valence by this
BEFORE_BUT, AFTER_BUT = Decimal("0.5"), Decimal("1.5")  # weights around the first 'but'
EXCLAMATION = Decimal("0.292")  # per '!', at most four
MAX_EXCLAMATIONS = 4
QUESTION = Decimal("0.18")  # per '?' when there are two or three
MANY_QUESTIONS = Decimal("0.96")  # for more than three
NORMALIZATION_ALPHA = 15.0  # s / sqrt(s^2 + alpha)
POLARITY_PLACES = 4

_VALENCE = T.DecimalType(18, 8)
_SUM = T.DecimalType(28, 8)
_WHITESPACE = r"[ \t\n\r\f\x0B]"


def _d(x: Decimal) -> Column:
    return F.lit(x).cast(_VALENCE)


def clean_lexicon(lexicon: DataFrame) -> DataFrame:
    """One row per lower-cased, trimmed token; tokens with inner white space
    never match and are dropped; a repeated token takes the mean of its
    distinct non-null values for each of valence and subjectivity."""
    token = F.lower(F.trim(F.col("token")))
    rows = lexicon.select(token.alias("token"), "valence", "subjectivity").where(
        ~F.col("token").rlike(_WHITESPACE) & (F.col("token") != "")
    )
    return rows.groupBy("token").agg(
        F.expr("avg(DISTINCT valence)").cast(_VALENCE).alias("valence"),
        F.expr("avg(DISTINCT subjectivity)").cast(_VALENCE).alias("lex_subjectivity"),
    )


def clean_modifiers(modifiers: DataFrame) -> DataFrame:
    """One row per lower-cased, trimmed modifier token with its kind (case
    ignored) and the mean of its distinct non-null intensities."""
    token = F.lower(F.trim(F.col("token")))
    rows = modifiers.select(token.alias("token"), F.lower(F.trim(F.col("kind"))).alias("kind"), "intensity").where(
        ~F.col("token").rlike(_WHITESPACE) & (F.col("token") != "")
    )
    return rows.groupBy("token").agg(
        F.min("kind").alias("kind"),
        F.expr("avg(DISTINCT intensity)").cast(_VALENCE).alias("intensity"),
    )


def _token_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per token: position, token, its three previous tokens, and
    the text's first 'but' position and punctuation counts."""
    prepared = docs.select(id_col, text_col).select(
        F.col(id_col).alias("_id"),
        tokens(F.col(text_col)).alias("_toks"),
        count_char(F.col(text_col), "!").alias("_excl"),
        count_char(F.col(text_col), "?").alias("_ques"),
    ).withColumn("_but", F.array_position(F.col("_toks"), "but"))
    toks, none = F.col("_toks"), F.lit(None).cast("string")
    # The tokens next to themselves moved by one to three places.  The longer lists
    # end in rows without a token, which the lexicon never matches.  The outer form keeps
    # Spark from tokenizing every text a second time to leave out empty lists.
    moved = [F.concat(F.array(*[none] * n), toks).alias(f"p{n}") for n in (1, 2, 3)]
    zipped = prepared.select("_id", "_but", "_excl", "_ques", F.arrays_zip(toks.alias("tok"), *moved).alias("_zipped"))
    placed = zipped.select("_id", "_but", "_excl", "_ques", F.posexplode_outer("_zipped").alias("_at", "_token"))
    return placed.select("_id", "_but", "_excl", "_ques", (F.col("_at") + 1).alias("pos"), "_token.*")


def _apply_modifier(v: Column, kind: Column, scale: Decimal) -> Column:
    step = _d(BOOST * scale)
    toward = F.when(v < 0, -step).otherwise(step)
    return (
        F.when(kind == "booster", v + toward)
        .when(kind == "dampener", v - toward)
        .when(kind == "negator", v * _d(NEGATION))
        .otherwise(v)
        .cast(_VALENCE)
    )


def score_texts(docs: DataFrame, id_col: str, text_col: str, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """Polarity and subjectivity per id, for texts with at least one token
    the lexicon knows.  Use :func:`with_scores` to attach scores to a table
    (texts without matches score 0)."""
    lex = small_lookup(clean_lexicon(lexicon))
    mods = small_lookup(clean_modifiers(modifiers))
    rows = _token_rows(docs, id_col, text_col).join(lex, F.col("tok") == lex["token"]).drop("token")
    for n in (1, 2, 3):
        m = mods.select(
            F.col("token").alias(f"m{n}_token"), F.col("kind").alias(f"k{n}"), F.col("intensity").alias(f"i{n}")
        )
        rows = rows.join(m, F.col(f"p{n}") == F.col(f"m{n}_token"), "left").drop(f"m{n}_token")

    v = F.col("valence").cast(_VALENCE)
    for n, scale in zip((1, 2, 3), DISTANCE_SCALES):
        v = _apply_modifier(v, F.col(f"k{n}"), scale)
    but = F.col("_but")
    weight = (
        F.when((but > 0) & (F.col("pos") < but), _d(BEFORE_BUT))
        .when((but > 0) & (F.col("pos") > but), _d(AFTER_BUT))
        .otherwise(_d(Decimal(1)))
    )
    contribution = F.when(F.col("valence").isNotNull(), (v * weight).cast(_VALENCE))

    intensifier = F.col("k1").isin("booster", "dampener")
    scaled_subj = F.when(
        F.col("lex_subjectivity").isNotNull(),
        F.least(
            F.col("lex_subjectivity") * F.when(intensifier, F.coalesce(F.col("i1"), _d(Decimal(1)))).otherwise(_d(Decimal(1))),
            _d(Decimal(1)),
        ).cast(_VALENCE),
    )
    per_text = rows.groupBy("_id").agg(
        F.sum(contribution).cast(_SUM).alias("s"),
        F.count(contribution).alias("n_valence"),
        F.avg(scaled_subj).alias("subj"),
        F.max("_excl").alias("excl"),
        F.max("_ques").alias("ques"),
    )
    s = F.col("s")
    excl = F.least(F.col("excl"), F.lit(MAX_EXCLAMATIONS)).cast(_VALENCE) * _d(EXCLAMATION)
    ques = (
        F.when(F.col("ques") > 3, _d(MANY_QUESTIONS))
        .when(F.col("ques") >= 2, F.col("ques").cast(_VALENCE) * _d(QUESTION))
        .otherwise(_d(Decimal(0)))
    )
    amplified = F.when(s > 0, s + excl + ques).when(s < 0, s - excl - ques).otherwise(s).cast("double")
    compound = amplified / F.sqrt(amplified * amplified + F.lit(NORMALIZATION_ALPHA))
    polarity = F.when(F.col("n_valence") > 0, F.round(compound, POLARITY_PLACES) + F.lit(0.0)).otherwise(F.lit(0.0))
    subjectivity = F.coalesce(F.col("subj").cast("double"), F.lit(0.0))
    return per_text.select(F.col("_id").alias(id_col), polarity.alias("polarity"), subjectivity.alias("subjectivity"))


def with_scores(df: DataFrame, id_col: str, text_col: str, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """``df`` with ``polarity`` and ``subjectivity`` of its text column
    (replacing any stored values); 0 and 0 without lexicon matches or text."""
    scores = score_texts(df, id_col, text_col, lexicon, modifiers)
    base = df.drop("polarity", "subjectivity")
    joined = base.join(scores, id_col, "left")
    return joined.withColumn("polarity", F.coalesce(F.col("polarity"), F.lit(0.0))).withColumn(
        "subjectivity", F.coalesce(F.col("subjectivity"), F.lit(0.0))
    )


def lexicon_coverage(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per candidate: posts, tokens, tokens the lexicon scores (non-null
    valence), their share and posts without any scored token."""
    lex = broadcast_if_small(clean_lexicon(lexicon).where(F.col("valence").isNotNull()).select("token"))
    toks = posts.select("pk", "candidate", tokens(F.col("text")).alias("toks"))
    per_post_tokens = toks.select("pk", "candidate", F.coalesce(F.size("toks"), F.lit(0)).alias("n_tokens"))
    covered = (
        toks.select("pk", F.explode("toks").alias("token"))
        .join(lex, "token")
        .groupBy("pk")
        .agg(F.count(F.lit(1)).alias("n_covered"))
    )
    per_post = per_post_tokens.join(covered, "pk", "left").fillna(0, ["n_covered"])
    return (
        per_post.groupBy("candidate")
        .agg(
            F.count(F.lit(1)).alias("n_posts"),
            F.sum("n_tokens").alias("n_tokens"),
            F.sum("n_covered").alias("n_covered"),
            F.count(F.when(F.col("n_covered") == 0, F.lit(1))).alias("posts_without_match"),
        )
        .select(
            "candidate",
            "n_posts",
            "n_tokens",
            "n_covered",
            F.try_divide(F.col("n_covered").cast("double"), F.col("n_tokens").cast("double")).alias("covered_share"),
            "posts_without_match",
        )
    )


def rescore_store(posts: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """Stored scores next to fresh ones, with where the stance or the
    objectivity filter outcome would change.  The store is not touched."""
    fresh = with_scores(
        posts.select("pk", "text", F.col("polarity").alias("old_polarity"), F.col("subjectivity").alias("old_subjectivity")),
        "pk",
        "text",
        lexicon,
        modifiers,
    )

    def counted(p: str, s: str) -> Column:
        return F.coalesce((F.col(p) != 0) & (F.col(s) < 0.5), F.lit(False))

    return fresh.select(
        "pk",
        "old_polarity",
        F.col("polarity").alias("new_polarity"),
        "old_subjectivity",
        F.col("subjectivity").alias("new_subjectivity"),
        counted("old_polarity", "old_subjectivity").alias("counted_old"),
        counted("polarity", "subjectivity").alias("counted_new"),
    ).withColumn(
        "stance_flip",
        F.col("counted_old") & F.col("counted_new") & (F.signum("old_polarity") != F.signum("new_polarity")),
    )
