"""Periodic runs: stretches of text that say the same words over and over.

A run with period q is a stretch in which words q apart are identical, at least
four periods and six words long, that no neighbouring word extends.  Each word is
matched with its earlier occurrences; a match adds one to the length of the
diagonal of its lag, and a diagonal that ends emits its run if it is long enough.

A frequent word has far too many earlier occurrences to look at all of them.
Lags are therefore taken in bands, and a word counts together with the words after
it, as many as every run of the band must repeat.  That is at least two periods, and
then only the nearest earlier occurrence can belong to a run: a nearer one would
give the run a shorter period.  So each word extends one diagonal in each band, and
texts drop out of the bands for whose lags they repeat too little.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from stancewatch.llm.common import bounded_batches

PERIODS = 4
LEAST_WORDS = 6
# Texts are searched together up to about this many bytes; a longer one alone.
GROUP_BYTES = 4 << 20
RUNS = "array<struct<start: long, length: long, period: long>>"


def _pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Numbers for pairs of numbers: equal pairs, and only those, get the same."""
    return pd.factorize(left.astype(np.int64) * (int(right.max(initial=0)) + 1) + right)[0]


def _phrases(ids: np.ndarray, length: int, size: int) -> np.ndarray:
    """Numbers for the phrases of ``size`` words that begin at each word, from those
    of ``length`` words, which cover them with two that may overlap."""
    later = np.zeros_like(ids)
    later[: len(ids) - size + length] = ids[size - length :]
    return _pairs(ids, later)


def _lags(phrases: np.ndarray) -> np.ndarray:
    """How far back the nearest earlier occurrence of each phrase is; 0 if none."""
    lags = np.zeros(len(phrases), np.int64)
    repeated = np.flatnonzero(np.bincount(phrases)[phrases] > 1)
    repeated = repeated[np.argsort(phrases[repeated], kind="stable")]
    same = phrases[repeated[1:]] == phrases[repeated[:-1]]
    lags[repeated[1:][same]] = np.diff(repeated)[same]
    return lags


def find_runs(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of several texts: rows of text, start, length and period, sorted.

    ``words`` holds a number for each word, one text after another, and ``sizes``
    the number of words of each text.
    """
    # A word of its own after each text keeps phrases from matching across texts.
    text = np.repeat(np.arange(len(sizes)), sizes + 1)
    starts = np.cumsum(sizes + 1) - sizes - 1
    ids = np.empty(len(text), np.int64)
    ends = starts + sizes
    is_word = np.ones(len(text), bool)
    is_word[ends] = False
    ids[is_word] = words
    ids[ends] = words.max(initial=-1) + 1 + np.arange(len(sizes))
    place = np.arange(len(text)) - starts[text]
    found, length, low = [], 1, 1
    keep = sizes >= LEAST_WORDS
    while True:
        if not keep.all():
            chosen = keep[text]
            ids, text, place = ids[chosen], text[chosen], place[chosen]
        if not len(ids):
            break
        high = max(low, 3 * low // 2)
        size = max(LEAST_WORDS, PERIODS * low) - low
        while 2 * length <= size:
            ids, length = _phrases(ids, length, 2 * length), 2 * length
        lags = _lags(_phrases(ids, length, size) if size > length else ids)
        at = np.flatnonzero((lags >= low) & (lags <= high))
        if len(at):
            first = np.r_[True, (np.diff(at) != 1) | (np.diff(lags[at]) != 0)]
            begin = at[first]
            period = lags[begin]
            matched = np.diff(np.r_[np.flatnonzero(first), len(at)]) + size - 1
            long = matched + period >= np.maximum(LEAST_WORDS, PERIODS * period)
            begin, period, matched = begin[long], period[long], matched[long]
            found.append(np.stack([text[begin], place[begin] - period, matched + period, period], 1))
        low = high + 1
        # A run with a longer lag repeats this many phrases of the present size.
        repeats = np.bincount(text[lags > 0], minlength=len(sizes))
        keep = (sizes >= PERIODS * low) & (repeats >= (PERIODS - 1) * low - size + 1)
    runs = np.concatenate(found) if found else np.zeros((0, 4), np.int64)
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _search(texts: list[str | None]) -> tuple[pa.Array, list[str]]:
    """The runs of each text, and its words without their repeats."""
    # bytes.split knows ASCII white space only, as words are defined.
    split = [(text or "").encode().split() for text in texts]
    sizes = np.array([len(words) for words in split])
    every = np.empty(sizes.sum(), object)
    every[:] = [word for words in split for word in words]
    runs = find_runs(pd.factorize(every)[0], sizes)
    bounds = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1))
    collapsed = []
    for words, first, last in zip(split, bounds, bounds[1:]):
        if first < last:
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, runs[first:last, 1] + runs[first:last, 3], 1)
            np.add.at(change, runs[first:last, 1] + runs[first:last, 2], -1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
        collapsed.append(b" ".join(words).decode())
    parts = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in (1, 2, 3)], ["start", "length", "period"])
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), parts), collapsed


def periodic_runs(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """The runs of every text, and the text without what they repeat.

    Words are runs of anything but ASCII white space.  Returns for each row: the
    key, runs (start, length and period in words, by start, then period) and
    collapsed: the words, joined by single spaces, except those that a run contains
    after its first period.  A null or empty text has no runs and collapses to an
    empty text; repeated keys and null keys are rows like any other.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(pa.compute.fill_null(pa.compute.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
            cuts = np.flatnonzero(np.diff(sizes // GROUP_BYTES)) + 1
            for first, last in zip([0, *cuts], [*cuts, len(sizes)]):
                part = batch.slice(first, last - first)
                runs, collapsed = _search(part["text"].to_pylist())
                yield pa.RecordBatch.from_arrays([part[key], runs, pa.array(collapsed, "string")], [key, "runs", "collapsed"])

    rows = bounded_batches(docs).select(key, "text")
    return rows.mapInArrow(search, f"{key} {rows.schema[key].dataType.simpleString()}, runs {RUNS}, collapsed string")
