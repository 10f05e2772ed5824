"""Streaming jobs give the batch answers on the odd tables."""

from __future__ import annotations

import base64
import zlib
from datetime import datetime

from pyspark.sql import functions as F

from conftest import tables_dir
from linkrank.plans import crawl_jobs
from linkrank.streaming import crawl_stream


def test_in_link_counts_equal_batch_counts(spark):
    tables = tables_dir("odd")
    streamed = {(r.url, r.linking_docs) for r in crawl_stream.stream_in_link_counts(spark, tables).collect()}
    links = crawl_jobs.distinct_links(spark, tables)
    batch = {(r.url, r.n) for r in links.groupBy(F.col("dst_url").alias("url")).agg(F.count("*").alias("n")).collect()}
    assert streamed == batch


def test_stream_links_cover_latest_fetch_links(spark):
    tables = tables_dir("odd")
    streamed = crawl_stream.stream_link_extraction(spark, tables)
    assert streamed.count() == streamed.dropDuplicates(["doc_id", "fetched_at", "dst_url"]).count()
    latest = {(r.doc_id, r.dst_url) for r in crawl_jobs.distinct_links(spark, tables).collect()}
    assert latest <= {(r.doc_id, r.dst_url) for r in streamed.collect()}


def test_stream_dictionary_ids_are_unique(spark):
    tables = tables_dir("odd")
    ids = crawl_stream.stream_url_dictionary(spark, tables)
    assert ids.count() == ids.select("url").distinct().count() == ids.select("id").distinct().count()


def test_stream_dictionary_covers_stream_links(spark):
    tables = tables_dir("odd")
    links = crawl_stream.stream_link_extraction(spark, tables)
    urls = {r.u for r in links.select(F.col("src_url").alias("u")).union(links.select("dst_url")).collect()}
    ids = {r.url for r in crawl_stream.stream_url_dictionary(spark, tables).collect()}
    assert ids == urls


def test_link_stream_restarts_without_loss_or_repeats(spark, tmp_path):
    source = tables_dir("odd")
    crawl = spark.read.parquet(f"{source}/crawl_dump.parquet")
    cut = crawl.agg(F.expr("percentile_approx(unix_micros(fetched_at), 0.5)")).collect()[0][0]
    early = crawl.filter(F.unix_micros("fetched_at") <= cut)
    late = crawl.filter(F.unix_micros("fetched_at") > cut)
    tables = tmp_path / "tables"
    spark.read.parquet(f"{source}/doc_urls.parquet").write.parquet(str(tables / "doc_urls.parquet"))
    early.coalesce(1).write.parquet(str(tables / "crawl_dump.parquet" / "part=1"))
    run_dir = str(tmp_path / "run")
    crawl_stream.stream_link_extraction(spark, str(tables), run_dir=run_dir).count()
    late.coalesce(1).write.parquet(str(tables / "crawl_dump.parquet" / "part=2"))
    resumed = crawl_stream.stream_link_extraction(spark, str(tables), run_dir=run_dir)
    rows = [tuple(r) for r in resumed.collect()]
    assert len(rows) == len(set(rows))
    whole = {tuple(r) for r in crawl_stream.stream_link_extraction(spark, source).collect()}
    assert set(rows) == whole


def test_stream_dictionary_ids_survive_restart(spark, tmp_path):
    source = tables_dir("odd")
    crawl = spark.read.parquet(f"{source}/crawl_dump.parquet")
    cut = crawl.agg(F.expr("percentile_approx(unix_micros(fetched_at), 0.5)")).collect()[0][0]
    tables = tmp_path / "tables"
    spark.read.parquet(f"{source}/doc_urls.parquet").write.parquet(str(tables / "doc_urls.parquet"))
    crawl.filter(F.unix_micros("fetched_at") <= cut).coalesce(1).write.parquet(str(tables / "crawl_dump.parquet" / "part=1"))
    run_dir = str(tmp_path / "run")
    first = {r.url: r.id for r in crawl_stream.stream_url_dictionary(spark, str(tables), run_dir=run_dir).collect()}
    crawl.filter(F.unix_micros("fetched_at") > cut).coalesce(1).write.parquet(str(tables / "crawl_dump.parquet" / "part=2"))
    second = {r.url: r.id for r in crawl_stream.stream_url_dictionary(spark, str(tables), run_dir=run_dir).collect()}
    assert all(second[u] == i for u, i in first.items())
    assert len(set(second.values())) == len(second)


def test_stream_links_equal_batch_links_of_every_fetch(spark):
    from linkrank.operators import crawl as C
    from linkrank.sources.tables import read_table

    tables = tables_dir("odd")
    crawl = read_table(spark, tables, "crawl_dump")
    chain = C.extract_links(crawl, read_table(spark, tables, "doc_urls"), fetches=C.distinct_fetches(crawl))
    batch = chain.decoded.select(
        "doc_id", "fetched_at", "src_url", F.explode(C.page_targets("html", "src_url")).alias("dst_url")
    )
    streamed = crawl_stream.stream_link_extraction(spark, tables)
    assert {tuple(r) for r in streamed.collect()} == {tuple(r) for r in batch.collect()}


def test_streams_keep_fetches_that_arrive_ten_days_late(spark, tmp_path):
    # Made-up pages: the second file is ten days older than the first.
    page = lambda href: base64.b64encode(zlib.compress(f'<a href="{href}">x</a>'.encode())).decode()
    tables, schema = tmp_path / "tables", "doc_id long, payload string, fetched_at timestamp"
    spark.createDataFrame([(1, "http://a.test/1"), (2, "http://a.test/2")], "doc_id long, url string").write.parquet(str(tables / "doc_urls.parquet"))
    backup = spark.createDataFrame([(2, page("http://b.test/backup"), datetime(2026, 3, 12))], schema)
    backup.write.parquet(str(tables / "crawl_dump_backup.parquet"))
    jobs = {"links": crawl_stream.stream_link_extraction, "ids": crawl_stream.stream_url_dictionary}
    seen = {}
    for part, (doc, day) in enumerate([(1, 12), (2, 2)]):
        rows = spark.createDataFrame([(doc, page(f"http://b.test/{doc}"), datetime(2026, 3, day))] * 2, schema)
        rows.coalesce(1).write.parquet(str(tables / "crawl_dump.parquet" / f"part={part}"))
        for name, job in jobs.items():
            seen[name] = [tuple(r) for r in job(spark, str(tables), run_dir=str(tmp_path / name)).collect()]
    assert sorted(r[3] for r in seen["links"]) == ["http://b.test/1", "http://b.test/2"]
    assert {u for u, _ in seen["ids"]} == {f"http://{h}.test/{i}" for h in "ab" for i in (1, 2)}
    assert sorted(i for _, i in seen["ids"]) == [0, 1, 2, 3]
