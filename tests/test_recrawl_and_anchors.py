"""Link texts and recrawl planning on small made-up crawls."""

from __future__ import annotations

import base64
import datetime as dt
import math
import zlib

import pytest

from linkrank.plans import crawl_jobs
from linkrank.sources.tables import SCHEMAS


def write_crawl(spark, folder: str, fetches: list[tuple], urls: list[tuple]) -> str:
    """Tables of a made-up crawl; fetches are (document, day of March 2026, html)."""
    rows = [
        (doc, None if html is None else base64.b64encode(zlib.compress(html.encode())).decode(), dt.datetime(2026, 3, 1) + dt.timedelta(days=day))
        for doc, day, html in fetches
    ]
    spark.createDataFrame(rows, SCHEMAS["crawl_dump"]).write.parquet(f"{folder}/crawl_dump.parquet")
    spark.createDataFrame(urls, SCHEMAS["doc_urls"]).write.parquet(f"{folder}/doc_urls.parquet")
    return folder


def test_texts_of_links(spark, tmp_path):
    first = (
        '<p><a href="/x">Read  <b>More</b>\n</a> <a href="/x" class=c>READ more</A> <a href="/y"> &amp; É </a>'
        '<a href="mailto:me"> mail</a> <a href="/empty"><img src="i"></a> <A HREF="/upper">no</A> <article class="a"><link href="/z">no</article>'
        '<a\thref="http://b.test/">b</a><a href="/%zz">bad</a><a href="/open">never closed'
    )
    second = '<a href="http://a.test/x/">read more</a> <a href="http://a.test/2">me</a>'
    fetches = [(1, 0, '<a href="/old">old</a>'), (1, 1, first), (1, 1, first), (2, 0, second), (3, 0, second), (4, 0, None), (5, 0, "")]
    tables = write_crawl(spark, f"{tmp_path}/crawl", fetches, [(1, "http://a.test"), (2, "http://a.test/2"), (4, "http://a.test/4"), (5, None)])
    found = crawl_jobs.anchor_text_index(spark, tables).collect()
    expected = {("http://a.test/x", "read more"): 2, ("http://a.test/y", "&amp; é"): 1, ("http://b.test", "b"): 1, ("http://a.test/2", "me"): 1}
    assert {(r.url, r.text): r.documents for r in found} == expected and len(found) == len(expected)


def test_chance_that_links_changed(spark, tmp_path):
    def page(*targets: str) -> str:
        return " ".join(f'<a href="/{t}">{t}</a>' for t in targets)

    fetches = [
        (1, 0, page("a", "b")), (1, 0, page("a", "b")), (1, 2, page("b", "a", "a")), (1, 3, page("b")), (2, 1, page("c")), (2, 5, page("d")),
        (3, 4, page("e")), (4, 10, page("no url")), (5, 12, None), (6, 0, page("f")), (6, 4, page("f")),
    ]
    urls = [(1, "http://a.test/1"), (2, "http://a.test/2"), (3, "http://b.test/3"), (5, "http://a.test/5"), (6, "http://c.test:80/6")]
    tables = write_crawl(spark, f"{tmp_path}/crawl", fetches, urls)
    found = {r.doc_id: tuple(r)[1:] for r in crawl_jobs.recrawl_priority(spark, tables).collect()}
    # On a.test, two of three intervals, seven days in all, saw a change.
    rates = {1: (2 / 7, 2), 2: (2 / 7, 0), 3: (2 / 11, 1), 6: (0, 1)}
    assert found.keys() == rates.keys()
    for doc, (rate, age) in rates.items():
        assert found[doc] == (dict(urls)[doc], pytest.approx(rate), pytest.approx(age), pytest.approx(1 - math.exp(-rate * age)))


def test_without_refetches_no_rate_is_known(spark, tmp_path):
    tables = write_crawl(spark, f"{tmp_path}/once", [(1, 0, "x")], [(1, "http://a.test")])
    assert [tuple(r) for r in crawl_jobs.recrawl_priority(spark, tables).collect()] == [(1, "http://a.test", None, 0.0, None)]
    nothing = write_crawl(spark, f"{tmp_path}/nothing", [], [])
    assert crawl_jobs.recrawl_priority(spark, nothing).collect() == crawl_jobs.anchor_text_index(spark, nothing).collect() == []
