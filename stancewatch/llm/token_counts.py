"""Token counts under a unigram vocabulary, without the tokens.

The best way to cut a text into pieces has the highest sum of piece scores.  An
Aho-Corasick automaton finds all pieces in a word in one pass, and for each
position only the best score and its number of pieces are kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancewatch.llm.common import bounded_batches

SPACE = "▁"
# An unknown character scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0
# Distinct words that a task remembers; beyond it, a word is counted again.
MEMO_WORDS = 300_000


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their scores; ``byte_fallback`` makes an unknown character
    one token for each of its UTF-8 bytes; else a run of them is one token."""

    pieces: tuple[tuple[str, float], ...]
    byte_fallback: bool


def read_vocabulary(path: str) -> Vocabulary:
    """The ordinary pieces of a SentencePiece model file."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.vocab_size())
    special = [model.is_unknown(i) or model.is_control(i) or model.is_unused(i) or model.is_byte(i) for i in ids]
    pieces = tuple((model.id_to_piece(i), model.get_score(i)) for i in ids if not special[i])
    return Vocabulary(pieces, any(map(model.is_byte, ids)))


@lru_cache(maxsize=2)
def counter(vocabulary: Vocabulary) -> Callable[[str], int]:
    """A function that counts the tokens of a piece of text.

    Among equal scores the piece that begins first wins, as in the tokenizers
    that read such vocabularies: they go through the starts from left to right
    and replace a result only by a better one.
    """
    automaton = ahocorasick.Automaton()
    for piece, score in vocabulary.pieces:
        automaton.add_word(piece, (len(piece), score))
    automaton.make_automaton()
    unknown = min(score for _, score in vocabulary.pieces) - UNKNOWN_PENALTY

    def count(text: str) -> int:
        best = [0.0] + [float("-inf")] * len(text)
        pieces = [0] * (len(text) + 1)
        unknowns = [False] * (len(text) + 1)
        # The automaton reports the ends in order, and for each end the longest piece first.
        found = automaton.iter(text)
        end, match = next(found, (len(text), None))
        for at in range(1, len(text) + 1):
            single = False
            while end == at - 1 and match:
                length, score = match
                single |= length == 1
                if best[at - length] + score > best[at]:
                    best[at] = best[at - length] + score
                    pieces[at] = pieces[at - length] + 1
                end, match = next(found, (len(text), None))
            if not single and best[at - 1] + unknown > best[at]:
                best[at] = best[at - 1] + unknown
                size = len(text[at - 1].encode()) if vocabulary.byte_fallback else not unknowns[at - 1]
                pieces[at] = pieces[at - 1] + size
                unknowns[at] = True
        return pieces[-1]

    return count


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens``, the number of tokens of ``text``.

    A text gets a space in front, and spaces count as ``▁``.  Where no piece of
    the vocabulary reaches across the start of a word, words are counted apart
    and each distinct word once in a while; the sum is the same.  A null or
    empty text has no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    apart = not any(SPACE in piece.lstrip(SPACE) for piece, _ in vocabulary.pieces)

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count, memo = counter(shared.value), {}

        def total(text: str | None) -> int:
            if not text:
                return 0
            if not apart:
                return count(SPACE + text.replace(" ", SPACE))
            n, spaces = 0, ""
            for word in text.split(" "):
                spaces += SPACE
                if word:
                    word, spaces = spaces + word, ""
                    if (own := memo.get(word)) is None:
                        own = memo[word] = count(word)
                    n += own
            if len(memo) > MEMO_WORDS:
                memo.clear()
            return n + (count(spaces) if spaces else 0)

        for texts in batches:
            yield pd.Series([total(text) for text in texts], dtype="int64")

    return bounded_batches(docs).withColumn("n_tokens", counted("text"))
