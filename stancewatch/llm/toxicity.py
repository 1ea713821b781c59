"""Toxic language, scored by clause with a weighted finite-state grammar.

A text is read as clauses of marked words: insults, threats, whom they are aimed at,
negations and words of reporting.  One small machine for each kind follows a clause
from its start to its end; composed, they are a single automaton whose final states
carry weights.  So "you are an idiot", "not an idiot" and "they called him an idiot"
weigh differently though they hold the same word.

Insults and all weights are learned from labelled texts.  An insult is a word or the
beginning of words that marks toxic texts in many different surroundings; its weight
is a cautious logarithm of how much more often toxic texts hold it.  What a final
state adds is learned the same way; where few labelled texts show it, it stays near
its prior.  The weights of a text's clauses add up, and a logistic curve fitted to the
labelled texts turns the sum into a score.  No language is named: all word lists apply
to every text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancewatch.llm.common import bounded_batches, materialize

# About how many labelled texts to learn from, of each label, drawn by hashes of doc_id.
SAMPLE_ROWS = 10_000
DRAWS = 1 << 20
# A learned insult has at least this weight (less where few texts are labelled), in
# this many different surroundings.
LEAST_WEIGHT = 2.5
LEAST_SURROUNDINGS = 5
SHORTEST_STEM, LONGEST_STEM = 4, 10
# Labelled texts that a prior weight counts for.
PRIOR_TEXTS = 20
# Clauses add up to this weight at most.
MOST_WEIGHT = 30.0
# Distinct words that a task remembers.
MEMO_WORDS = 300_000

# Words of English, German, French and Spanish that give a clause its direction.
TARGETS = "you your yours he she they them him her these those people du dich dir ihr euch sie ihn tu toi vous te elle ils eux tú usted ustedes ellos ella"
NEGATIONS = "not no never neither without isn't aren't wasn't don't nicht kein keine keinen nie niemals pas jamais aucun sans nunca jamás ningún tampoco sin"
REPORTS = "said says say called calls claimed wrote quoted quote according allegedly sagte sagt nannte schrieb laut zufolge dit disait appelé écrit selon dijo dice llamó escribió según"
THREATS = "kill murder hurt destroy shoot stab beat burn hang töten umbringen schlagen verbrennen erschießen tuer frapper détruire brûler matar golpear destruir quemar"

PIECES = re.compile(r"[^\W_]+(?:'[^\W_]+)?|[.,;:!?\n]")
INSULT, THREAT, TARGET, NEGATION, REPORT, END = range(6)


@dataclass(frozen=True)
class Machine:
    """States from 0 and the steps between them; other symbols change nothing."""

    steps: dict[tuple[int, int], int]


# 1: a target was named.
AIMED = Machine({(0, TARGET): 1})
# 1: a negation stands before; 2: it covers a hit; 3: a hit came first.
NEGATED = Machine({(0, NEGATION): 1, (1, INSULT): 2, (1, THREAT): 2, (0, INSULT): 3, (0, THREAT): 3})
# 1: a word of reporting stands before; 2: a hit is reported; 3: a hit came first.
REPORTED = Machine({(0, REPORT): 1, (1, INSULT): 2, (1, THREAT): 2, (0, INSULT): 3, (0, THREAT): 3})
# 1: a threat; 2: an insult, with or without a threat.
HIT = Machine({(0, THREAT): 1, (0, INSULT): 2, (1, INSULT): 2})
MACHINES = (HIT, AIMED, NEGATED, REPORTED)


@lru_cache(maxsize=1)
def compose() -> tuple[list[list[int]], list[tuple[int, ...]]]:
    """One automaton that follows all machines at once: its steps by state and
    symbol, and the machines' states that each of its states stands for."""
    states, table = [(0,) * len(MACHINES)], []
    for state in states:
        table.append([])
        for symbol in range(END):
            after = tuple(m.steps.get((own, symbol), own) for m, own in zip(MACHINES, state))
            if after not in states:
                states.append(after)
            table[-1].append(states.index(after))
    return table, states


def reading(state: tuple[int, ...]) -> str | None:
    """What a clause that ends in this state says; None if nothing toxic."""
    hit, aimed, negated, reported = state
    if not hit or (hit == 1 and not aimed):
        return None
    kind = "threat" if hit == 1 else "aimed insult" if aimed else "insult"
    return kind + (" negated" if negated == 2 else "") + (" reported" if reported == 2 else "")


READINGS = tuple(sorted({reading(state) for state in product(range(3), range(2), range(4), range(4))} - {None}))


def prior(said: str) -> float:
    """What a reading adds to the weight of its words before anything is learned."""
    weight = 2.0 if said.startswith("threat") else 0.5 if said.startswith("aimed") else 0.0
    return weight - 6.0 * ("negated" in said) - 4.0 * ("reported" in said)


@dataclass(frozen=True)
class Grammar:
    """Weights of insults (whole words, and beginnings of words, which end in ``*``)
    and of readings, and the curve from their sum to the odds of a text."""

    insults: dict[str, float]
    readings: dict[str, float]
    slope: float = 1.0
    level: float = -4.0


def features(word: str) -> list[str]:
    """The word, then its beginnings from the longest on."""
    return [word, *(word[:size] + "*" for size in range(min(LONGEST_STEM, len(word)), SHORTEST_STEM - 1, -1))]


def clause_reader(grammar: Grammar) -> Callable[[str], list[tuple[str, float]]]:
    """A function that reads a text and gives, for each toxic clause, what it says and
    the weight of its insults."""
    table, states = compose()
    said = [reading(state) for state in states]
    listed = {}
    for words, symbol in ((TARGETS, TARGET), (NEGATIONS, NEGATION), (REPORTS, REPORT), (THREATS, THREAT)):
        listed |= {word: (symbol, 0.0) for word in words.split()}
    listed |= {mark: (END, 0.0) for mark in ".,;:!?\n"}
    memo: dict[str, tuple[int, float] | None] = {}

    def mark(word: str) -> tuple[int, float] | None:
        found = listed.get(word)
        if found is None:
            weight = next((grammar.insults[f] for f in features(word) if f in grammar.insults), None)
            found = None if weight is None else (INSULT, weight)
        if len(memo) > MEMO_WORDS:
            memo.clear()
        memo[word] = found
        return found

    def read(text: str) -> list[tuple[str, float]]:
        found = []
        state, weight = 0, 0.0
        for word in [*PIECES.findall(text.lower()), "."]:
            marked = memo[word] if word in memo else mark(word)
            if marked is None:
                continue
            symbol, own = marked
            if symbol != END:
                state, weight = table[state][symbol], weight + own
            elif state:
                if said[state]:
                    found.append((said[state], weight))
                state, weight = 0, 0.0
        return found

    return read


def total_weight(grammar: Grammar, clauses: list[tuple[str, float]]) -> float:
    """What the clauses of a text weigh together; none counts in its favour."""
    return min(sum(max(weight + grammar.readings[said], 0.0) for said, weight in clauses), MOST_WEIGHT)


def text_score(grammar: Grammar, clauses: list[tuple[str, float]]) -> float:
    """From 0 to 1, by the weight of the clauses."""
    return 1 / (1 + math.exp(-grammar.level - grammar.slope * total_weight(grammar, clauses)))


def _fit_curve(weights: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and level of the logistic curve from weights to labels, by Newton's
    method; a small penalty keeps them finite where the labels are told apart."""
    inputs = np.stack([weights, np.ones(len(weights))], 1)
    penalty = np.diag([1.0, 0.01])
    curve = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-inputs @ curve))
        slope = inputs.T @ (toxic - chance) - penalty @ curve
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + penalty
        curve += np.clip(np.linalg.solve(bend, slope), -2, 2)
    return max(float(curve[0]), 0.0), float(curve[1])


def _odds(toxic: float, n_toxic: float, other: float, n_other: float) -> float:
    """How much more often toxic texts have something, as a logarithm."""
    return math.log((toxic + 0.5) / (n_toxic + 1)) - math.log((other + 0.5) / (n_other + 1))


def least_weight(n_other: int) -> float:
    """The weight that an insult needs.  What no harmless text holds weighs up to
    log(2 n + 2) among n of them; half of that must be left."""
    return min(LEAST_WEIGHT, math.log(2 * n_other + 2) / 2)


def _sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """Labelled texts: about ``rows`` of each label, or all if there are fewer."""
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {row.toxic: row["count"] for row in known.groupBy("toxic").count().collect()}
    drawn = [F.when(F.col("toxic") == label, DRAWS * rows // size) for label, size in sizes.items()]
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(DRAWS)) < F.coalesce(*drawn, F.lit(0)))
    texts = docs.where("text is not null").select("doc_id", "text")
    return materialize(texts.join(F.broadcast(chosen), "doc_id").select("text", "toxic"))


def _learn_insults(sample: DataFrame, n_toxic: int, n_other: int) -> dict[str, float]:
    """Words and beginnings of words that mark toxic texts."""

    def held(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = Counter()
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = {word for word in PIECES.findall(text.lower()) if word[0].isalnum()}
                counts.update((f, int(toxic)) for f in {f for word in words for f in features(word)})
            yield pd.DataFrame([(f, toxic, n) for (f, toxic), n in counts.items()], columns=["feature", "toxic", "n"])

    counts = sample.mapInPandas(held, "feature string, toxic int, n long").groupBy("feature")
    counts = counts.agg(F.sum(F.expr("if(toxic = 1, n, 0)")).alias("toxic"), F.sum(F.expr("if(toxic = 0, n, 0)")).alias("other"))
    lean = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("other") + 0.5) / (n_other + 1))
    least = least_weight(n_other)
    likely = counts.where((F.col("toxic") >= LEAST_SURROUNDINGS) & (lean >= least))
    # Each likely insult once for every pair of words around it: copies of a text add none.
    words = materialize(likely)

    def around(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = set()
            for text in batch["text"]:
                words = PIECES.findall(text.lower())
                for before, word, after in zip(["", *words], words, [*words[1:], ""]):
                    seen.update((f, f"{before} {after}") for f in features(word))
            yield pd.DataFrame(list(seen), columns=["feature", "around"])

    places = sample.where("toxic = 1").mapInPandas(around, "feature string, around string")
    places = places.join(F.broadcast(words), "feature").groupBy("feature", "toxic", "other").agg(F.countDistinct("around").alias("places"))
    found = places.where(F.col("places") >= LEAST_SURROUNDINGS).collect()
    weights = {}
    for row in found:
        toxic = min(row.toxic, row.places)
        doubt = math.sqrt(1 / (toxic + 0.5) + 1 / (row.other + 0.5))
        weights[row.feature] = _odds(toxic, n_toxic, row.other, n_other) - doubt
    return {feature: weight for feature, weight in weights.items() if weight >= least}


def learn(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Grammar:
    """Learn a grammar from the texts of ``docs`` that ``labels`` marks as toxic (1)
    or not (0), about ``rows`` of each at most.

    Null labels and texts are left out, and a doc_id with several labels counts as
    toxic if one of them says so.  Without texts of both kinds only threats are
    known, at their prior weights.
    """
    sample = _sample(docs, labels, rows)
    sizes = {row.toxic: row["count"] for row in sample.groupBy("toxic").count().collect()}
    grammar = Grammar({}, {said: prior(said) for said in READINGS})
    n_toxic, n_other = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic or not n_other:
        return grammar
    grammar = replace(grammar, insults=_learn_insults(sample, n_toxic, n_other))
    shared = sample.sparkSession.sparkContext.broadcast(grammar)

    @F.pandas_udf("array<string>")
    def readings(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        read = clause_reader(shared.value)
        for texts in batches:
            yield texts.map(lambda text: list({said for said, _ in read(text)}))

    read = sample.select("toxic", F.explode_outer(readings("text")).alias("said")).groupBy("said", "toxic").count().collect()
    seen = {(row.said, row.toxic): row["count"] for row in read}
    weights = {}
    for said in READINGS:
        toxic, other = seen.get((said, 1), 0), seen.get((said, 0), 0)
        # How this reading differs from the odds that its words have by themselves.
        learned = min(_odds(toxic, n_toxic, other, n_other) - least_weight(n_other), 0.0)
        weights[said] = (learned * (toxic + other) + prior(said) * PRIOR_TEXTS) / (toxic + other + PRIOR_TEXTS)
    grammar = replace(grammar, readings=weights)
    shared_weights = sample.sparkSession.sparkContext.broadcast(grammar)

    @F.pandas_udf("double")
    def weighed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        read = clause_reader(shared_weights.value)
        for texts in batches:
            yield texts.map(lambda text: total_weight(shared_weights.value, read(text))).astype("float64")

    known = np.array(sample.select(weighed("text"), "toxic").collect(), float)
    slope, level = _fit_curve(known[:, 0], known[:, 1])
    # The sample may hold another share of toxic texts than the labels do.
    share = labels.where("toxic in (0, 1)").agg(F.avg("toxic")).first()[0]
    level += math.log(share / (1 - share)) - math.log(n_toxic / n_other)
    return replace(grammar, slope=slope, level=level)


def score(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """Add ``score``, from 0 to 1, to every row of ``docs`` by its whole ``text``.
    A null or empty text has the score of a text without a toxic clause."""
    shared = docs.sparkSession.sparkContext.broadcast(grammar)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        read = clause_reader(shared.value)
        for texts in batches:
            yield pd.Series([text_score(shared.value, read(text or "")) for text in texts], dtype="float64")

    return bounded_batches(docs).withColumn("score", scored("text"))
