"""Merkle manifests against trees built level by level.  The documents are made up
for the tests."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from stancewatch.llm import manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][i : i + 2]) for i in range(0, len(found[-1]), 2)])
    return found


def siblings(tree, at):
    for nodes in tree[:-1]:
        if at ^ 1 < len(nodes):
            yield nodes[at ^ 1]
        at >>= 1


@pytest.mark.parametrize("n", [1, 2, 3, 7, 8, 1000])
def test_log_positions_follow_from_level_and_last_leaf(n):
    leaves = [str(i) for i in range(n)]
    tree = levels(leaves)
    log = manifest.write_log(leaves, len(tree) - 1)
    assert sum(map(len, tree)) == len(log)
    for level, nodes in enumerate(tree):
        for at, node in enumerate(nodes):
            assert log[manifest.log_position(level, manifest.np.int64(at), n)] == node


def test_proofs_equal_brute_force(spark):
    rows = [(i, "s" if i % 3 else None, ("de", None, "é", "en", "en")[i % 5], i if i % 4 else None, "é" * i) for i in range(1, 60)]
    rows += [(7, "other", "en", 1, "same id"), (None, None, "one", None, None), (3, *rows[2][1:])]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    docs = docs.withColumns({"tree": F.lit("x"), "index": F.lit(1), "digest": F.lit("y")})

    def leaf(row):
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    by_language = {}
    for row in rows:
        by_language.setdefault(row[2], []).append(((row[0] is not None, row[0] or 0), leaf(row)))
    order = sorted(by_language, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [levels([node for _, node in sorted(by_language[lang])]) for lang in order]
    top = levels([tree[-1][0] for tree in trees])
    expected = []
    for place, tree in enumerate(trees):
        for at, node in enumerate(tree[0]):
            proof = digest(*siblings(tree, at), *siblings(top, place))
            expected.append((node, tree[-1][0], top[-1][0], proof, top[-1][0]))
    proofs = manifest.document_proofs(docs, height=2)  # small pieces of the log, so several tiers
    found = proofs.select(
        "leaf",
        "subroot",
        "root",
        manifest.siblings_digest(F.col("steps")),
        manifest.fold(F.col("received"), F.col("steps")),
    )
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    wrong = manifest.document_proofs(docs, F.sha2("text", 256)).where("doc_id = 5")
    assert wrong.select(manifest.fold(F.col("received"), F.col("steps")) == F.col("root")).first()[0] is False


def test_no_documents_have_no_proofs(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string")
    assert manifest.document_proofs(docs).count() == 0
