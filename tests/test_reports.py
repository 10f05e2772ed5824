"""Crawl reports and estimates against exact counts on the odd tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import tables_dir
from linkrank.functions.urls import url_host_text
from linkrank.plans import crawl_jobs, graph_jobs


def test_page_link_quality_adds_up(spark):
    tables = tables_dir("odd")
    quality = crawl_jobs.page_link_quality(spark, tables)
    resolved = crawl_jobs.resolve_links(spark, tables).groupBy("doc_id").agg(
        F.count(F.when(F.col("dst_url").isNotNull(), 1)).alias("kept")
    )
    joined = quality.join(resolved, "doc_id", "left").fillna(0, ["kept"])
    assert joined.filter(F.col("matches") != F.col("mail_dropped") + F.col("rejected") + F.col("kept")).count() == 0
    links = crawl_jobs.distinct_links(spark, tables).groupBy("doc_id").count()
    check = quality.join(links, "doc_id", "left").fillna(0, ["count"])
    assert check.filter(F.col("distinct_targets") != F.col("count")).count() == 0


def test_approx_distinct_urls_within_two_percent(spark):
    tables = tables_dir("sf0.001")
    exact = crawl_jobs.url_vocabulary(spark, tables).count()
    estimate = crawl_jobs.approx_distinct_urls(spark, tables).collect()[0][0]
    assert abs(estimate - exact) <= 0.02 * exact


def test_approx_targets_per_host_within_five_percent(spark):
    tables = tables_dir("sf0.001")
    links = crawl_jobs.distinct_links(spark, tables).withColumn("host", url_host_text(F.col("src_url")))
    exact = {r.host: r.n for r in links.groupBy("host").agg(F.countDistinct("dst_url").alias("n")).collect()}
    estimate = {r.host: r.distinct_targets for r in crawl_jobs.approx_distinct_targets_per_host(spark, tables).collect()}
    assert set(estimate) == set(exact)
    assert all(abs(estimate[h] - exact[h]) <= 0.05 * exact[h] for h in exact)


def test_in_degree_quantiles_are_taken_values_with_close_ranks(spark):
    tables = tables_dir("sf0.01")
    degrees = sorted(r.in_degree for r in graph_jobs.in_degrees(spark, tables).collect())
    n = len(degrees)
    for row in graph_jobs.approx_in_degree_quantiles(spark, tables).collect():
        ranks = [i for i, d in enumerate(degrees, start=1) if d == row.in_degree]
        assert ranks, row
        assert min(abs(r - row.q * n) for r in ranks) <= 0.001 * n + 1


def test_refetch_changes_match_per_match_computation(spark):
    from pyspark.sql import Window

    from linkrank.operators import crawl as C

    tables = tables_dir("odd")
    got = sorted(tuple(r) for r in crawl_jobs.refetch_link_changes(spark, tables).collect())
    crawl = C.distinct_fetches(crawl_jobs._crawl(spark, tables))
    newest = Window.partitionBy("doc_id").orderBy(F.col("fetched_at").desc())
    ranked = crawl.withColumn("_rank", F.row_number().over(newest)).filter(F.col("_rank") <= 2)
    two = ranked.withColumn("_n", F.max("_rank").over(Window.partitionBy("doc_id"))).filter(F.col("_n") == 2).drop("_n")
    chain = C.extract_links(crawl, crawl_jobs._doc_urls(spark, tables), fetches=two)
    sets = {}
    for r in chain.resolved.filter(F.col("dst_url").isNotNull()).select("doc_id", "_rank", "dst_url").collect():
        sets.setdefault(r.doc_id, ({doc: set() for doc in (1, 2)}))[r._rank].add(r.dst_url)
    for doc_id in {r.doc_id for r in two.join(chain.pages.select("doc_id"), "doc_id").collect()}:
        sets.setdefault(doc_id, {1: set(), 2: set()})
    want = sorted(
        [(d, u, "added") for d, s in sets.items() for u in s[1] - s[2]]
        + [(d, u, "removed") for d, s in sets.items() for u in s[2] - s[1]]
    )
    assert got == want


def test_invalid_link_rows_match_per_match_computation(spark):
    from linkrank.functions.urls import href_reason

    tables = tables_dir("odd")
    got = sorted(tuple(r) for r in crawl_jobs.invalid_url_report(spark, tables).filter("source = 'link'").collect())
    resolved = crawl_jobs.resolve_links(spark, tables).filter(F.col("dst_url").isNull())
    want = resolved.select(F.lit("link").alias("source"), "doc_id", F.col("href").alias("raw"), href_reason("href", "src_url"))
    assert got == sorted(set(tuple(r) for r in want.collect()))
    page = crawl_jobs.invalid_url_report(spark, tables).filter("source = 'page'")
    assert {r.reason for r in page.collect()} <= {"empty", "syntax", "no_host"}
