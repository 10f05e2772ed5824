"""Link matching on raw HTML and the mail-link filter."""

from __future__ import annotations

from linkrank.operators.crawl import drop_mail_links, extract_hrefs

# Made-up page fragments, one per matching rule.
CASES = [
    ('<a class="c" href="/x">', ["/x"]),
    ('<article><link href="/s.css">', ["/s.css"]),
    ('<a data-href="/d" href="/x">', ["/d"]),
    ('<A HREF="/x">', []),
    ("<a href='/x'>", []),
    ('<a\nhref="/x">', []),
    ('<a href="mailto:x@a.test">', []),
    ('<a name="n">mailto: <a href="/x">', []),
    ('<a href="">x</a><a href="/y">', ["", "/y"]),
    ('<a href="/ x">', []),
    ("", []),
]


def test_match_rules(spark):
    pages = spark.createDataFrame([(i, html) for i, (html, _) in enumerate(CASES)], "doc_id long, html string")
    kept = drop_mail_links(extract_hrefs(pages)).orderBy("doc_id", "match_no").collect()
    got = {i: [] for i in range(len(CASES))}
    for r in kept:
        got[r.doc_id].append(r.href)
    assert got == {i: want for i, (_, want) in enumerate(CASES)}


def test_match_numbers_keep_gaps_after_mail_filter(spark):
    html = '<a href="/a"><a href="mailto:x"><a href="/b">'
    pages = spark.createDataFrame([(1, html)], "doc_id long, html string")
    rows = drop_mail_links(extract_hrefs(pages)).orderBy("match_no").collect()
    assert [(r.match_no, r.anchor, r.href) for r in rows] == [(1, '<a href="/a"', "/a"), (3, '<a href="/b"', "/b")]
