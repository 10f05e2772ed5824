"""URL rules: fixed cases and a differential test against java.net.URI."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from linkrank.functions.urls import canonical_url, resolve_href

PAGE = "http://a.test/p"

HREF_CASES = [
    ("/X/", "http://a.test/x"),
    ("//b.test/y", "http://b.test/y"),
    ("https://www.b.test/", "http://www.b.test"),
    ("www.b.test/y", "http://a.test/p/b.test/y"),
    ("q", "http://a.test/p/q"),
    ("../q", "http://a.test/q"),
    ("/../q", "http://a.test/../q"),
    ("/x//y/./z", "http://a.test/x/y/z"),
    ("/x/..", "http://a.test/"),
    ("/x y", "http://a.test/xy"),
    ("/Für", "http://a.test/für"),
    ("#top", "http://a.test/p/#top"),
    ("/r?u=https://c.test/", "http://a.test/r?u=http://c.test"),
    ("javascript:void(0)", "http://a.test/p/javascript:void(0)"),
    ("ftp://b.test/f", "http://a.test/p/ftp:/b.test/f"),
    ("", "http://a.test/p"),
    ("/%zz", None),
    ("http://a_b.test/x", None),
    ("//[::1]/x", None),
    ("/a/b/.", "http://a.test/a/b/"),
    ("/a/b/../", "http://a.test/a/"),
    ("/./", "http://a.test/"),
    ("//a.test:/x//y", "http://a.test/x/y"),
]

PAGE_CASES = [
    ("https://A.test/P/", "http://a.test/p"),
    ("http://a.test/?id=6", "http://a.test/?id=6"),
    ("http://a.test:8080/X#Top", "http://a.test:8080/x#top"),
    ("www.a.test/p", None),
    (None, None),
    ("  \t", None),
    ("/", None),
    ("http://a.test/x\r", None),
    ("http://[::1]/x", None),
    ("http://[::1]:80", None),
    ("http://1.2.3.4/[", None),
    ("http://1.2.3.4/x", "http://1.2.3.4/x"),
    ("www.http://www.a.test/www.", "http://a.test"),
    ("ht tp://a.test/\tb\n//c/", "http://a.test/b/c"),
    ("https://a.test?u=https://b.test//", "http://a.test?u=http://b.test/"),
]


def test_hrefs_resolve_against_their_page(spark):
    df = spark.createDataFrame(HREF_CASES, "href string, want string")
    got = df.select("href", "want", resolve_href("href", f"'{PAGE}'").alias("got")).collect()
    assert [(r.href, r.got) for r in got] == [(r.href, r.want) for r in got]


def test_page_urls_canonical(spark):
    df = spark.createDataFrame(PAGE_CASES, "url string, want string")
    got = df.select("url", "want", canonical_url("url").alias("got")).collect()
    assert [(r.url, r.got) for r in got] == [(r.url, r.want) for r in got]


@pytest.mark.parametrize("seed", [1, 2])
def test_parsing_and_path_steps_match_java_uri(spark, seed):
    rng = random.Random(seed)
    pieces = ["/", "//", ".", "..", "a", "B", "?", "#", ":", "%2F", "%zz", "_", "é", "-", "80", "@"]
    prefixes = ["http://a.test", "http://b.test:0080", "", "http://x_y.test", "//c.test", "http://e.test:"]
    # Texts that the other rules leave alone.
    cases = {rng.choice(prefixes) + "".join(rng.choice(pieces) for _ in range(rng.randint(0, 9))) + "z" for _ in range(1500)}
    found = spark.createDataFrame([(c,) for c in cases], "url string").select("url", canonical_url("url").alias("c")).collect()
    jvm = spark.sparkContext._jvm

    def parsed(text):
        try:
            uri = jvm.java.net.URI(text)
        except Exception:
            return None
        return uri.normalize().toString().lower() if uri.getHost() else None

    assert [(r.url, r.c) for r in found] == [(r.url, parsed(r.url)) for r in found]
