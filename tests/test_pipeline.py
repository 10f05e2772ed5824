"""Crawl to graph on a small made-up crawl of one site."""

from __future__ import annotations

import base64
import shutil
import zlib

import pytest
from pyspark.sql import functions as F

from linkrank.operators import crawl as C
from linkrank.operators import graph as G
from linkrank.plans.crawl_jobs import crawl_to_rankings, site_graph, site_link_rank

# Made-up crawl: page URLs as logged and the hrefs on each page.
DOCS = {
    10: ("https://site.test/a/", ["/b", "/b/", "//site.test/c/"]),
    11: ("http://site.test/b", ["../c", "mailto:x@site.test"]),
    12: ("http://site.test/c", ["https://site.test/A", "/d", "http://zzz.test/x"]),
    13: ("http://site.test/e", ["/c", "/%zz"]),
    14: ("http://site.test/f", []),
}


def _crawl(spark):
    rows = []
    for doc_id, (_, hrefs) in DOCS.items():
        html = "".join(f'<p><a href="{h}">link</a></p>\n' for h in hrefs)
        payload = base64.b64encode(zlib.compress(html.encode())).decode()
        rows.append((doc_id, payload, "2026-03-02 10:00:00"))
    # An older fetch of doc 13 that must not count.
    old = base64.b64encode(zlib.compress(b'<a href="/zzz">')).decode()
    rows.append((13, old, "2026-03-01 10:00:00"))
    crawl = spark.createDataFrame(rows, "doc_id long, payload string, t string")
    urls = spark.createDataFrame([(d, u) for d, (u, _) in DOCS.items()] + [(99, "http://site.test/none")], "doc_id long, url string")
    return crawl.select("doc_id", "payload", F.col("t").cast("timestamp").alias("fetched_at")), urls


def test_dictionary_and_site_graph(spark):
    crawl, urls = _crawl(spark)
    chain = C.extract_links(crawl, urls)
    dictionary = G.build_url_index(C.url_vocabulary(chain.pages, chain.links))
    got = sorted((r.id, r.url) for r in dictionary.collect())
    want = [(i, f"http://site.test/{c}") for i, c in enumerate("abcdef")] + [(6, "http://zzz.test/x")]
    assert got == want
    graph = site_graph(spark, chain.links, chain.pages, dictionary, "site.test")
    forward = {r.id: r.neighbors for r in G.adjacency_lists(graph).collect()}
    assert forward == {0: [1, 2], 1: [2], 2: [0, 3], 3: [], 4: [2], 5: []}
    reverse = {r.id: r.in_neighbors for r in G.reverse_graph(graph).collect()}
    assert reverse == {0: [2], 1: [0], 2: [0, 1, 4], 3: [2], 4: [], 5: []}


def test_documents_without_page_url_are_rejected(spark):
    crawl, urls = _crawl(spark)
    bad_urls = urls.filter(F.col("doc_id") != 14).unionByName(spark.createDataFrame([(14, "www.site.test/f")], "doc_id long, url string"))
    pages, rejects = C.attach_page_urls(C.latest_fetches(crawl), bad_urls)
    assert sorted(r.doc_id for r in rejects.collect()) == [14]
    assert sorted(r.doc_id for r in pages.collect()) == [10, 11, 12, 13]


def test_dense_index_ignores_partitioning(spark):
    urls = spark.createDataFrame([(f"http://h{i % 97}.test/{i}",) for i in range(3000)] + [(None,), ("http://h1.test/1",)], "url string")
    for parts in (1, 7):
        index = G.build_url_index(urls.repartition(parts))
        rows = sorted((r.id, r.url) for r in index.collect())
        assert [i for i, _ in rows] == list(range(3000))
        assert [u for _, u in rows] == sorted(u for _, u in rows)


def test_crawl_to_rankings_resumes_from_snapshots(spark, tmp_path):
    crawl, urls = _crawl(spark)
    tables = str(tmp_path / "tables")
    crawl.write.parquet(f"{tables}/crawl_dump.parquet")
    urls.write.parquet(f"{tables}/doc_urls.parquet")
    full_dir = str(tmp_path / "full")
    full = sorted(tuple(r) for r in crawl_to_rankings(spark, tables, site="site.test", run_dir=full_dir).collect())
    assert {r[0] for r in full} == {"rank", "authority", "hub"}
    # A stopped run: everything up to the fifth link rank iteration and third
    # HITS round, plus a half-written sixth iteration without its marker.
    stopped = tmp_path / "stopped"
    stopped.mkdir()
    keep = ["quarantine", "links", "pages", "url_dictionary", "edges", "forward", "reverse"]
    keep += [f"rank_{i}" for i in range(1, 6)] + [f"round_{i}" for i in range(1, 4)]
    for name in keep:
        shutil.copytree(f"{full_dir}/{name}", stopped / name)
    shutil.copytree(f"{full_dir}/rank_6", stopped / "rank_6")
    (stopped / "rank_6" / "_SUCCESS").unlink()
    resumed = sorted(tuple(r) for r in crawl_to_rankings(spark, tables, site="site.test", run_dir=str(stopped)).collect())
    assert [(a, b, c) for a, b, c, _ in resumed] == [(a, b, c) for a, b, c, _ in full]
    assert [d for *_, d in resumed] == pytest.approx([d for *_, d in full])


def test_site_graph_keeps_targets_linked_from_off_site(spark):
    pages = spark.createDataFrame([(1, "http://s.test/a"), (2, "http://o.test/b"), (3, "http://s.test/a")], "doc_id long, url string")
    links = spark.createDataFrame(
        [(1, "http://s.test/a", "http://s.test/c"), (3, "http://s.test/a", "http://s.test/c"), (2, "http://o.test/b", "http://s.test/d")],
        "doc_id long, src_url string, dst_url string",
    )
    dictionary = spark.createDataFrame(
        [(0, "http://o.test/b"), (1, "http://s.test/a"), (2, "http://s.test/c"), (3, "http://s.test/d")], "id long, url string"
    )
    graph = site_graph(spark, links, pages, dictionary, "s.test")
    assert {r.id: r.neighbors for r in G.adjacency_lists(graph).collect()} == {1: [2, 2], 2: [], 3: []}


def test_site_link_rank_of_the_crawl(spark, tmp_path):
    crawl, urls = _crawl(spark)
    tables = str(tmp_path / "tables")
    crawl.write.parquet(f"{tables}/crawl_dump.parquet")
    urls.write.parquet(f"{tables}/doc_urls.parquet")
    ranks = {r.url: round(r.rank, 9) for r in site_link_rank(spark, tables, site="site.test").collect()}
    want = [0.200903076, 0.147393099, 0.326345668, 0.200903076, 0.062227540, 0.062227540]
    assert ranks == {f"http://site.test/{c}": w for c, w in zip("abcdef", want)}
