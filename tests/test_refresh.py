"""Ranking after a recrawl is merged into the saved graph."""

from __future__ import annotations

import pytest

from conftest import tables_dir
from linkrank.context import current_table
from linkrank.operators.graph import graph_vertices
from linkrank.plans.maintenance_jobs import rerank_after_recrawl


def test_ranks_cover_the_merged_graph(spark):
    rows = rerank_after_recrawl(spark, tables_dir("sf0.001")).collect()
    urls = {r.id: r for r in current_table(spark, "rerank_after_recrawl", "url_dictionary").collect()}
    edges = current_table(spark, "rerank_after_recrawl", "link_edges")
    assert sorted(r.id for r in rows) == sorted(r.id for r in graph_vertices(edges).collect())
    assert sum(r.rank for r in rows) == pytest.approx(1)
    assert any(r.is_new for r in rows)
    assert all((r.url, r.is_new) == ((urls[r.id].url, urls[r.id].is_new) if r.id in urls else (None, False)) for r in rows)
