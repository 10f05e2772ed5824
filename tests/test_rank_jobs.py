"""Ranking jobs on made-up tables with known answers."""

from __future__ import annotations

import pytest

from linkrank.plans import graph_jobs, text_jobs


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Home page 1 links to 2 and 3, 2 to 3, 3 back to 1; 4 links to 1 only,
    5 has no links at all.  Two saved ranks are null or missing."""
    folder = tmp_path_factory.mktemp("tables")
    made = {
        "link_edges": ([(1, 2), (1, 3), (2, 3), (3, 1), (3, 1), (4, 1), (5, None), (3, 3)], "src long, dst long"),
        "url_dictionary": ([(1, "http://a.test"), (2, "http://a.test/2"), (3, "http://b.test/3"), (5, "http://c.test:8/x")], "id long, url string"),
        "rank_checkpoint": ([(1, 0.5, 8), (1, 0.1, 7), (2, None, 8), (3, 0.2, 8), (9, 0.9, 8)], "id long, rank double, iteration int"),
        "hits_checkpoint": ([(1, 0.4, 0.4, 3), (4, 0.4, 0.4, 3), (3, 1.5, 0.25, 3)], "id long, authority double, hub double, round int"),
        "graph_text": ([("1\t0.5\t2",), ("2\t1",), ("x2\t1",), ("3\r\t1",)], "line string"),
        "crawl_text": ([("7\tabc\r",), ("+8\t",), ("9",), ("",), (" 1\tx",), ("7\tabc\td",), ("99999999999999999999\tx",)], "line string"),
        "doc_url_text": ([("7\t Http://A ",), ("-1\tu",), ("1.5\tu",)], "line string"),
    }
    for name, (rows, schema) in made.items():
        spark.createDataFrame(rows, schema).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


EDGES = [(1, 2), (1, 3), (2, 3), (3, 1), (3, 1), (4, 1), (3, 3)]


def updated(ranks: dict, edges: list, damping: float = 0.85) -> dict:
    out = {v: sum(a == v for a, _ in edges) for v in ranks}
    loose = sum(r for v, r in ranks.items() if not out[v])
    return {
        v: (1 - damping + damping * loose) / len(ranks) + damping * sum(ranks[a] / out[a] for a, b in edges if b == v) for v in ranks
    }


def by_key(frame) -> dict:
    return {r[0]: pytest.approx(r[1]) for r in frame.collect()}


def test_ranks_from_the_checkpoint(spark, tables):
    once = updated({1: 0.5, 2: 0.2, 3: 0.2, 4: 0.2, 5: 0.2}, EDGES)
    assert by_key(graph_jobs.link_rank_step(spark, tables)) == once
    assert by_key(graph_jobs.link_rank_restart(spark, tables)) == updated(once, EDGES)


def test_convergence_and_top_urls(spark, tables):
    ranks, moves = dict.fromkeys(range(1, 6), 0.2), []
    for k in range(1, 11):
        after = updated(ranks, EDGES)
        moves.append((k, pytest.approx(sum(abs(after[v] - ranks[v]) for v in ranks), abs=1e-8), pytest.approx(ranks[5])))
        ranks = after
    assert sorted(map(tuple, graph_jobs.link_rank_convergence(spark, tables).collect())) == moves
    top = graph_jobs.top_ranked_urls(spark, tables).collect()
    assert [(r.position, r.id) for r in top] == [(i, v) for i, v in enumerate(sorted((1, 2, 3, 5), key=lambda v: -ranks[v]), 1)]


def test_host_ranks_and_click_depth(spark, tables):
    ranks = dict.fromkeys(["a.test", "b.test", "c.test"], 1 / 3)
    for _ in range(10):
        ranks = updated(ranks, [("a.test", "b.test"), ("b.test", "a.test")])
    assert by_key(graph_jobs.host_link_rank(spark, tables)) == ranks
    assert {tuple(r) for r in graph_jobs.click_depth(spark, tables, "http://a.test").collect()} == {(1, 0), (2, 1), (3, 1), (4, None), (5, None)}


def test_saved_fractions_are_summed_unrounded(spark, tables):
    assert by_key(graph_jobs.authority_step(spark, tables))[1] == 0.4 + 2 * 0.25
    assert by_key(graph_jobs.hub_step(spark, tables))[3] == 2 * 0.4 + 1.5


def test_text_tables(spark, tables):
    ranks = {1: 0.5, 2: 0.5}
    for _ in range(10):
        ranks = updated(ranks, [(1, 2), (2, 1)])
    assert by_key(text_jobs.link_rank_from_text(spark, tables)) == ranks
    assert sorted(map(tuple, text_jobs.read_crawl_text(spark, tables).collect())) == [(7, "abc", None), (7, "abc", None), (8, "", None)]
    assert sorted(map(tuple, text_jobs.read_doc_url_text(spark, tables).collect())) == [(-1, "u"), (7, " Http://A ")]
    lines = {r.line for r in text_jobs.write_reverse_adjacency_text(spark, tables).collect()}
    assert lines == {"1\t3 3 4", "2\t1", "3\t1 2 3", "4\tHANG", "5\tHANG"}
