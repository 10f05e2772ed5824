"""Text formats (parse, write, read back) and the upsert laws."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from linkrank.context import current_lines, current_table
from linkrank.operators import graph as G
from linkrank.operators import upserts as U
from linkrank.plans import graph_jobs, text_jobs
from linkrank.sources import text as T

# Made-up graph text lines, valid and broken.
LINES = [
    "1\t0.5\t2 3 ",
    "2\tHANG",
    "3\t1  1\r",
    "3\t0.25\t2",
    "4\tNaN\t1",
    "x5\t1",
    "",
    "6",
    "7\t1\t2\t3",
    "8\t1e-7\tHANG",
    "9\t1.0\t2 a",
]


def test_parse_graph_lines(spark):
    lines = spark.createDataFrame([(x,) for x in LINES], "line string")
    parsed, bad = T.parse_graph_lines(lines)
    got = {r.id: (r.rank, r.neighbors) for r in parsed.collect()}
    assert got == {1: (0.5, [2, 3]), 2: (None, []), 3: (None, [1, 1]), 8: (1e-7, [])}
    assert sorted(r.line for r in bad.collect()) == sorted(["4\tNaN\t1", "x5\t1", "", "6", "7\t1\t2\t3", "9\t1.0\t2 a"])


def test_adjacency_text_round_trip(spark):
    edges = spark.createDataFrame([(1, 2), (1, 2), (2, 3), (3, None), (4, None), (2, 2)], "src long, dst long")
    path = os.path.join(tempfile.mkdtemp(prefix="linkrank-text-"), "graph")
    T.write_adjacency(edges, path)
    back, bad = T.read_adjacency(spark, path)
    assert bad.count() == 0
    want = {r.id: r.neighbors for r in G.adjacency_lists(edges).collect()}
    assert {r.id: r.neighbors for r in G.adjacency_lists(back).collect()} == want


def test_url_table_round_trip(spark):
    table = spark.createDataFrame([(0, "http://a.test/x\ty"), (5, "http://b.test/?q=1")], "id long, url string")
    path = os.path.join(tempfile.mkdtemp(prefix="linkrank-text-"), "urls")
    T.write_url_table(table, path)
    lines = [r.value.split("\t", 1) for r in spark.read.text(path).collect()]
    assert sorted((int(i), url) for i, url in lines) == sorted(tuple(r) for r in table.collect())


def _fetches(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, t string, payload string").select(
        "doc_id", F.col("t").cast("timestamp").alias("fetched_at"), "payload"
    )


def test_snapshot_merge_is_order_free_and_idempotent(spark):
    rows = [(1, "2026-03-01 00:00:00", "a"), (1, "2026-03-02 00:00:00", "b"), (2, "2026-03-01 00:00:00", "c"),
            (1, "2026-03-01 12:00:00", "late"), (2, "2026-03-01 00:00:00", "c")]
    first, second = _fetches(spark, rows[:2]), _fetches(spark, rows[2:])
    empty = U.empty_snapshot(spark)

    def view(df):
        return sorted((r.doc_id, r.payload, r.fetches) for r in U.snapshot_view(df).collect())

    a = U.merge_snapshot(U.merge_snapshot(empty, first), second)
    b = U.merge_snapshot(U.merge_snapshot(empty, second), first)
    c = U.merge_snapshot(a, second)
    assert view(a) == view(b) == view(c) == [(1, "b", 3), (2, "c", 1)]


def test_extend_dictionary_keeps_old_ids(spark):
    old = spark.createDataFrame([(3, "http://a.test"), (9, "http://b.test"), (10, "http://b.test")], "id long, url string")
    vocab = spark.createDataFrame([("http://c.test",), ("http://a.test",), ("http://0.test",)], "url string")
    got = sorted(tuple(r) for r in U.extend_dictionary(old, vocab).collect())
    assert got == [(3, "http://a.test", False), (9, "http://b.test", False), (10, "http://b.test", False),
                   (11, "http://0.test", True), (12, "http://c.test", True)]


def test_merge_out_links_replaces_recrawled_pages(spark):
    edges = spark.createDataFrame([(1, 2), (1, 3), (2, 3), (2, 3), (4, None)], "src long, dst long")
    ids = spark.createDataFrame([(1, "u1"), (2, "u2"), (3, "u3"), (4, "u4"), (7, "u1")], "id long, url string")
    pages = spark.createDataFrame([("u1",), ("u4",)], "url string")
    links = spark.createDataFrame([(10, "u1", "u2"), (11, "u1", "u2")], "doc_id long, src_url string, dst_url string")
    got = sorted((r.src, r.dst if r.dst is not None else -1) for r in U.merge_out_links(edges, ids, pages, links).collect())
    assert got == [(1, 2), (1, 2), (2, 3), (2, 3), (4, -1)]


def test_score_files_round_trip(spark):
    edges = spark.createDataFrame([(1, 2), (1, 3), (2, 3), (3, None)], "src long, dst long")
    scores = spark.createDataFrame([(1, 0.25), (2, 0.5), (3, 0.25)], "id long, rank double")
    folder = tempfile.mkdtemp(prefix="linkrank-text-")
    for layout in ("rank", "hits"):
        T.write_scores(scores, edges, f"{folder}/{layout}", layout, "rank")
        back, bad = T.read_scores(spark, f"{folder}/{layout}", layout)
        assert sorted((r.id, r.score, tuple(r.neighbors)) for r in back.collect()) == [(1, 0.25, (2, 3)), (2, 0.5, (3,)), (3, 0.25, ())]
        assert bad.isEmpty()
    T.write_adjacency(edges, f"{folder}/fresh")
    fresh, _ = T.read_scores(spark, f"{folder}/fresh")
    assert sorted((r.id, r.score) for r in fresh.collect()) == [(1, None), (2, None), (3, None)]


def test_saved_hits_lines_go_on_or_to_quarantine(spark):
    # Made-up lines, good ones first.
    good = ["1\t2 3 \t0.5", "2\tHANG", "3\t1\t2", "3\t1\t10", "4\tHANG\t1e3"]
    bad = ["5\t1\tNaN", "6\t1 x\t1", "", "7", "8\t1\t1\t1", "9\t1\t2\r", "x\t1\t1", "10\t\t1", "99999999999999999999\t1\t1"]
    lines = spark.createDataFrame([(x,) for x in good + bad], "line string")
    found = {r.id: (r.score, r.neighbors) for r in text_jobs.read_hits_lines(spark, lines).collect()}
    assert found == {1: (0.5, [2, 3]), 2: (1.0, []), 3: (2.0, [1]), 4: (1000.0, [])}
    assert sorted(r.line for r in current_table(spark, "read_hits_text", "quarantine").collect()) == sorted(bad)


def test_exports_are_found_under_a_stable_name(spark, tmp_path):
    jobs = [(text_jobs.write_adjacency_text, "adjacency_text", "graph"), (text_jobs.write_reverse_adjacency_text, "reverse_adjacency_text", "graph")]
    for turn, rows in enumerate(([(1, 2), (2, None)], [(1, 3), (3, 1)], [])):
        tables = f"{tmp_path}/{turn}"
        spark.createDataFrame(rows, "src long, dst long").write.parquet(f"{tables}/link_edges.parquet")
        spark.createDataFrame([(i, f"http://a.test/{i}") for i, _ in rows], "id long, url string").write.parquet(f"{tables}/url_dictionary.parquet")
        for job, name, table in [*jobs, (text_jobs.write_url_dictionary_text, "dictionary_text", "urls")]:
            written = sorted(r.line for r in job(spark, tables).collect())
            assert sorted(r.line for r in current_lines(spark, name, table).collect()) == written and len(written) == len(set(written)) >= len(rows)
        snapshots = graph_jobs.write_score_snapshots(spark, tables).collect()
        if rows:
            third = sorted((r.id, r["rank"]) for r in snapshots if r.iteration == 3)
            assert sorted((r.id, r["rank"]) for r in current_table(spark, "link_rank_snapshots", "iteration=3").collect()) == third
            assert {r.iteration for r in snapshots} == set(range(1, 11))
        else:
            assert snapshots == []


def test_drop_invalid_urls_and_missing_page_urls(spark):
    from linkrank.operators.crawl import attach_page_urls, drop_invalid_urls

    urls = spark.createDataFrame([("http://a.test/x",), ("http://a_b.test/",), ("/%zz",), (None,)], "url string")
    assert [r.url for r in drop_invalid_urls(urls, "url").collect()] == ["http://a.test/x"]
    fetches = spark.createDataFrame([(1, "p", None), (2, "p", None)], "doc_id long, payload string, fetched_at timestamp")
    logged = spark.createDataFrame([(1, "http://a.test/")], "doc_id long, url string")
    attached, rejects = attach_page_urls(fetches, logged)
    assert [r.doc_id for r in rejects.collect()] == [2]
    checked, _ = attach_page_urls(fetches, logged, on_missing="error")
    try:
        checked.collect()
    except Exception as error:
        assert "no valid page URL for document 2" in str(error)
    else:
        raise AssertionError("a document without a page URL must fail the job")
