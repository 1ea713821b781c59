"""Periodic runs against a search through all lags, on made-up texts."""

import random

import numpy as np

from stancewatch.llm import repeats


def all_runs(words):
    """Every lag by itself; of runs over the same words, the shortest period counts."""
    found = {}
    for lag in range(1, len(words) // 4 + 1):
        begin = lag
        for at in range(lag, len(words) + 1):
            if at == len(words) or words[at] != words[at - lag]:
                if at - begin + lag >= max(6, 4 * lag):
                    found.setdefault((begin - lag, at - begin + lag), lag)
                begin = at + 1
    return sorted((*run, lag) for run, lag in found.items())


def test_runs_equal_those_of_all_lags():
    draw = random.Random(7)
    for _ in range(300):
        texts = []
        for _ in range(draw.randint(1, 5)):
            text = [draw.randrange(3) for _ in range(draw.randint(0, 20))]
            for _ in range(draw.randint(0, 3)):
                text += [draw.randrange(3) for _ in range(draw.randint(1, 9))] * draw.randint(1, 7)
            texts.append(text * draw.choice([1, 1, 4]))
        words = np.array([word for text in texts for word in text], np.int64)
        found = repeats.find_runs(words, np.array([len(text) for text in texts]))
        assert found.tolist() == [[at, *run] for at, text in enumerate(texts) for run in all_runs(text)]


def test_long_texts_of_one_word_have_one_run():
    found = repeats.find_runs(np.zeros(300_000, np.int64), np.array([299_990, 10]))
    assert found.tolist() == [[0, 0, 299_990, 1], [1, 0, 10, 1]]


def test_texts_collapse_to_one_period(spark, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP_BYTES", 16)
    rows = [
        (1, "so  it\tgoes so it goes\nso it goes so it goes on"),
        (1, "no no no no no"),
        (2, "no no no no no no"),
        (3, None),
        (4, " \n"),
        (None, "a b a b a b a b a b a b é"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as runs", "2 as collapsed").coalesce(1)
    found = [(r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in repeats.periodic_runs(docs).collect()]
    assert found == [
        (1, [(0, 12, 3)], "so it goes on"),
        (1, [], "no no no no no"),
        (2, [(0, 6, 1)], "no"),
        (3, [], ""),
        (4, [], ""),
        (None, [(0, 6, 1)], "a b é"),
    ]
    assert repeats.periodic_runs(docs.limit(0)).count() == 0
