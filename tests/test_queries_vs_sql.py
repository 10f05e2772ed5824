"""Each job with result SQL agrees with DuckDB on the small and odd tables."""

from __future__ import annotations

import pytest

from conftest import tables_dir
from compare import duckdb_rows, mismatch
from linkrank.plans import crawl_jobs, graph_jobs, maintenance_jobs, text_jobs
from linkrank.plans.oracles import oracle_queries
from linkrank.streaming import crawl_stream

JOBS = {}
for module in (crawl_jobs, graph_jobs, maintenance_jobs, text_jobs, crawl_stream):
    for name in oracle_queries():
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)

# The ranking jobs iterate ten times, so they run once, on the harder tables.
SLOW = {"hits_job", "hits_max_normalized", "hits_restart", "hits_site_subgraph", "top_authority_urls",
        "top_hub_urls", "link_rank_job", "rank_change_report", "write_score_snapshots",
        "link_rank_dropping_isolated", "hits_from_text"}


def test_every_sql_has_a_job():
    assert set(oracle_queries()) == set(JOBS)


@pytest.mark.parametrize("name, folder", [(n, f) for n in sorted(oracle_queries()) for f in ("sf0.001", "odd") if f == "odd" or n not in SLOW])
def test_job_matches_sql(spark, name, folder):
    tables = tables_dir(folder)
    rows = [tuple(r) for r in JOBS[name](spark, tables).collect()]
    _, expected = duckdb_rows(oracle_queries()[name], tables)
    assert mismatch(rows, expected) is None
