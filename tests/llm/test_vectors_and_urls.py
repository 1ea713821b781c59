"""Vector searches against brute force, and URL rules."""

import numpy as np
import pytest

from stancewatch.llm import embedding_dedup, top_k, url_filter
from stancewatch.llm.common import connected_components


@pytest.fixture(scope="module")
def vectors(spark):
    """Random vectors with a group of near copies, ties and rows that don't count."""
    random = np.random.default_rng(0)
    base = random.standard_normal((300, 16))
    base[:40] = base[0] + 0.05 * random.standard_normal((40, 16))
    base[50] = base[51]
    odd = [None, [], [0.0] * 16, [1.0, None], [float("nan")] * 16, [float("inf")] * 16]
    rows = [(i, v) for i, v in enumerate([*base.tolist(), *odd])]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>")


def test_top_k_equals_brute_force(vectors):
    whole = top_k.quantize(vectors)
    own = {r.id: np.array(r.vector) for r in whole.collect() if len(r.vector) == 16}
    found = top_k.top_k(whole.where("id % 20 = 0"), whole, k=7).collect()
    for query in (i for i in own if i % 20 == 0):
        best = sorted((-int(own[query] @ v), i) for i, v in own.items() if i != query)[:7]
        assert [(-r.score, r.vec_id) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == best


def test_near_copies_equal_brute_force(vectors):
    found = {r.vec_id: r for r in embedding_dedup.near_copies(vectors).collect()}
    units = {r.id: np.array(r.vector) for r in embedding_dedup.unit_vectors(vectors).collect() if len(r.vector) == 16}
    assert len(found) == vectors.count()
    for i, row in found.items():
        links = [j for j, v in units.items() if i in units and j != i and units[i] @ v >= 0.9]
        assert row.n_links == len(links)
        assert row.kept == (row.component_id == i)
    assert found[39].component_id == 0 and found[51].component_id == 50


def test_a_single_link_joins_two_dense_groups(spark):
    # Both ends of the link have more closer neighbours than a list holds.
    angles = np.radians([0] * 30 + [48] * 30 + [12, 36])
    noise = 0.001 * np.random.default_rng(0).standard_normal((62, 14))
    rows = np.column_stack([np.cos(angles), np.sin(angles), noise]).tolist()
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>")
    found = {r.vec_id: r for r in embedding_dedup.near_copies(table).collect()}
    assert {r.component_id for r in found.values()} == {0}
    assert found[60].n_links == found[61].n_links == 31


def test_a_large_group_does_not_hide_missed_pairs(vectors, monkeypatch):
    search = embedding_dedup.neighbour_graph
    monkeypatch.setattr(embedding_dedup, "neighbour_graph", lambda *args: search(*args).where("a < 40 and b < 40"))
    found = {r.vec_id: r for r in embedding_dedup.near_copies(vectors).collect()}
    assert found[39].component_id == 0 and found[51].component_id == 50 and found[51].n_links == 1


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(7, 7), (300, 200)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert found == {**{i: 0 for i in range(101)}, 200: 200, 300: 200}


def test_longest_rule_wins_and_distrust_spreads(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("good.net", "/en/", "allow")], "host string, path string, verdict string")
    link = '<a href="http://bad.net/">x</a>'
    pages = [(1, "http://A.good.net/en/x?q", None), (2, "https://good.net/de", ""), (3, "http://fan.org/", link), (4, None, None), (5, "no host", None), (6, "http://other.org", None), (7, "http://bad.net/#x", None)]
    pages += [(10 + i, "http://bad.net/", None) for i in range(40)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(table, rules).collect()}
    assert found[1] == ("a.good.net", "/en/x", "good.net/en/", "allow")
    assert found[2] == ("good.net", "/de", "net/", "block")
    assert found[3] == ("fan.org", "/", None, "block")
    assert found[4] == found[5] == ("", "", None, "allow")
    assert found[6] == ("other.org", "", None, "allow")


def test_hosts_that_link_to_blocked_hosts_of_their_size_are_blocked(spark):
    rules = spark.createDataFrame([("bad.net", "/", "block"), ("mixed.org", "/x/", "block")], "host string, path string, verdict string")
    bad, fine = '<a href="http://bad.net/">x</a>', '<a href="http://fine.org/">x</a>'
    pages = [("http://bad.net/", None), ("http://fine.org/", None), ("http://mostly-fine.org/", bad + 3 * fine)]
    pages += [(f"http://fan{i}.org/", bad) for i in range(5)]
    pages += [(f"http://mixed.org/{part}/", None) for part in "xabc"]
    table = spark.createDataFrame([(i, *page) for i, page in enumerate(pages)], "page_id long, url string, html string")
    blocked = {r.page_id for r in url_filter.filter_urls(table, rules).where("verdict = 'block'").collect()}
    assert blocked == {0, 3, 4, 5, 6, 7, 8}


def test_trust_is_a_personalised_page_rank(spark):
    draw = np.random.default_rng(5)
    n, damping = 12, url_filter.DAMPING
    counts = draw.integers(1, 5, (n, n)) * (draw.random((n, n)) < 0.2) * (1 - np.eye(n, dtype=int))
    links = [(f"h{a}", f"h{b}", int(counts[a, b])) for a, b in zip(*np.nonzero(counts))]
    trust, distrust = np.zeros(n), np.zeros(n)
    trust[[0, 1]], distrust[[1, 2, 3]] = (1.0, 0.25), (0.5, 1.0, 1.0)
    linked = {host for a, b, _ in links for host in (a, b)}
    every = np.array([float(f"h{i}" in linked or trust[i] + distrust[i] > 0) for i in range(n)])

    def share(weights, seeds):
        """Of what reaches each host over links, the part that stems from the seeds."""
        step = weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)
        ranks = []
        for start in (seeds, every):
            rank = (1 - damping) * start
            for _ in range(url_filter.ROUNDS):
                rank = (1 - damping) * start + damping * rank @ step
            ranks.append(rank - (1 - damping) * start)
        return seeds + (1 - trust - distrust) * np.divide(ranks[0], ranks[1], out=np.zeros(n), where=ranks[1] > 1e-12)

    expected = np.stack([share(counts, trust), share(counts.T, distrust)], 1)
    seeds = [(f"h{i}", float(trust[i]), float(distrust[i])) for i in range(4)]
    found = url_filter.spread_trust(
        spark.createDataFrame(links, "source string, target string, n long"),
        spark.createDataFrame(seeds, "host string, trust double, distrust double"),
    ).collect()
    assert {row.host for row in found} == linked | {f"h{i}" for i in range(4)}
    assert all(np.allclose((row.trust, row.distrust), expected[int(row.host[1:])]) for row in found)
