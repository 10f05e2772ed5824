"""link rank and HITS on a six-vertex graph with known exact values."""

from __future__ import annotations

from decimal import Decimal

import pytest

from linkrank.operators import ranking as R
from linkrank.operators.graph import vertex_degrees


@pytest.fixture(scope="module")
def graph(spark):
    edges = [(0, 1), (0, 2), (1, 2), (2, 0), (2, 3), (4, 2)]
    markers = [(v, None) for v in range(6)]
    return spark.createDataFrame(edges + markers, "src long, dst long")


LINK_RANK = {
    1: [0.143055556, 0.143055556, 0.426388889, 0.143055556, 0.072222222, 0.072222222],
    2: [0.236712963, 0.116296296, 0.299282407, 0.236712963, 0.055497685, 0.055497685],
    10: [0.200903076, 0.147393099, 0.326345668, 0.200903076, 0.062227540, 0.062227540],
}


@pytest.mark.parametrize("iterations", [1, 2, 10])
def test_link_rank_values(graph, iterations):
    ranks = {r.id: r.rank for r in R.link_rank(graph, iterations).collect()}
    assert [round(ranks[v], 9) for v in range(6)] == LINK_RANK[iterations]
    assert sum(ranks.values()) == pytest.approx(1.0)


def test_link_rank_dropping_isolated_vertices(graph):
    ranks = {r.id: r.rank for r in R.link_rank(graph, 10, drop_isolated=True).collect()}
    assert 5 not in ranks
    assert [round(ranks[v], 9) for v in range(5)] == [0.157320561, 0.114949590, 0.255438938, 0.157320561, 0.047487398]


def test_link_rank_resumes_from_saved_ranks(graph):
    five = R.link_rank(graph, 5)
    resumed = {r.id: r.rank for r in R.link_rank(graph, 5, initial=five).collect()}
    assert [round(resumed[v], 9) for v in range(6)] == LINK_RANK[10]


HITS = {
    1: {0: (1, 2), 1: (1, 1), 2: (3, 2), 3: (1, 0), 4: (0, 1), 5: (0, 0)},
    2: {0: (2, 4), 1: (2, 3), 2: (4, 2), 3: (2, 0), 4: (0, 3), 5: (0, 0)},
    3: {0: (2, 6), 1: (4, 4), 2: (10, 4), 3: (2, 0), 4: (0, 4), 5: (0, 0)},
    10: {0: (32, 560), 1: (232, 396), 2: (560, 32), 3: (32, 0), 4: (0, 396), 5: (0, 0)},
}


@pytest.mark.parametrize("rounds", [1, 2, 3, 10])
def test_hits_values(graph, rounds):
    got = {r.id: (r.authority, r.hub) for r in R.hits(graph, rounds).collect()}
    assert got == HITS[rounds]


def test_hits_restart_equals_full_run(graph):
    five = R.hits(graph, 5)
    got = {r.id: (r.authority, r.hub) for r in R.hits(graph, 5, initial=five).collect()}
    assert got == HITS[10]


def test_hits_max_normalised_keeps_order(graph):
    got = {r.id: (r.authority, r.hub) for r in R.hits(graph, 10, normalize="max").collect()}
    assert got == {v: (a / 560, h / 560) for v, (a, h) in HITS[10].items()}


def test_top_pages_breaks_ties_by_url(spark):
    scores = spark.createDataFrame([(1, "b", 2.0), (2, "a", 2.0), (3, "c", 5.0), (4, "d", None)], "id long, url string, s double")
    rows = R.top_pages(scores, "s", 3).orderBy("position").collect()
    assert [(r.position, r.url) for r in rows] == [(1, "c"), (2, "a"), (3, "b")]


def test_hits_stays_exact_beyond_decimals(spark):
    n, rounds = 40, 26
    edges = spark.createDataFrame([(u, v) for u in range(n) for v in range(n) if u != v], "src long, dst long")
    assert (n - 1) ** rounds > 10**38
    assert {(r.authority, r.hub) for r in R.hits(edges, rounds).collect()} == {(float((n - 1) ** rounds),) * 2}
    scaled = R.hits(edges, rounds, normalize="max").collect()
    assert {(r.authority, r.hub) for r in scaled} == {(1.0, 1.0)}


def test_hits_resume_keeps_fractions(spark):
    saved = spark.createDataFrame([(0, 0.25, 0.4), (1, None, 0.4), (2, 1e40, 0.0)], "id long, authority double, hub double")
    edges = spark.createDataFrame([(0, 2), (1, 2), (2, 0), (1, 0)], "src long, dst long")
    got = {r.id: (r.authority, r.hub) for r in R.hits(edges, 1, initial=saved).collect()}
    assert got == {0: (0.4, 1e40), 1: (0.0, 1e40), 2: (0.8, 0.25)}


def test_hits_resume_keeps_exact_values_beyond_doubles(spark):
    # 2**54 + 3 rounds to 2**54 + 4; had the saved 2**54 + 1 passed through a
    # double it would have become 2**54, and the sum 2**54 + 2 rounds to 2**54.
    big = Decimal(2**54 + 1)
    saved = spark.createDataFrame([(0, big, big), (1, Decimal(3), Decimal(2))], "id long, authority decimal(38,0), hub decimal(38,0)")
    edges = spark.createDataFrame([(0, 1), (1, 0), (0, 0)], "src long, dst long")
    got = {r.id: r.authority for r in R.hits(edges, 1, initial=saved).collect()}
    assert got[0] == float(2**54 + 3) == float(2**54 + 4)


def test_salted_hub_step_adds_every_edge_once(spark, graph):
    authority = spark.createDataFrame([(v, float(v + 1)) for v in range(6)], "id long, authority double")
    hot = R.hot_targets(vertex_degrees(graph), 1)
    assert {(r.id, r.salts) for r in hot.collect()} == {(2, 3)}
    salted = R.salted_edges_by_dst(graph, hot)
    assert {r.salt for r in salted.collect()} > {0}
    hubs = R.hub_step(authority, salted, hot, R.Digits.for_sums(6, 3)).collect()
    assert {r.id: float(r.hub) for r in hubs} == {0: 5, 1: 3, 2: 5, 4: 3}


def test_cached_partitions_stay_small_as_graphs_grow(spark):
    assert R.edge_partitions(500_000_000) >= 500


def test_early_hits_rounds_use_fewer_parts(spark, monkeypatch):
    used, step = [], R.authority_step
    monkeypatch.setattr(R, "authority_step", lambda hubs, edges, digits: used.append(digits.whole) or step(hubs, edges, digits))
    edges = spark.createDataFrame([(0, 1), (1, 0)] * 1000, "src long, dst long")
    scores = {r.id: (r.authority, r.hub) for r in R.hits(edges, 4).collect()}
    assert scores == {0: (1e12, 1e12), 1: (1e12, 1e12)}
    assert used == [1, 1, 2, 2]
