"""Decoding of base64 zlib payloads, complete and broken."""

from __future__ import annotations

import base64
import zlib

from pyspark.sql import functions as F

from linkrank.context import BATCH_SETTING
from linkrank.functions.codec import decode_payload, inflate_payload
from linkrank.operators.crawl import decode, decode_pages, extract_hrefs


def _payload(raw: bytes) -> str:
    return base64.b64encode(raw).decode()


PAGE = ("<html><body>" + "Grüße <a href=\"/x\">x</a> " * 4000 + "</body></html>").encode()


def test_complete_page_round_trips():
    assert inflate_payload(_payload(zlib.compress(PAGE))) == (PAGE.decode(), True, None)


def test_empty_page_is_complete():
    assert inflate_payload(_payload(zlib.compress(b""))) == ("", True, None)


def test_failures_keep_a_prefix_and_give_a_reason():
    packed = zlib.compress(PAGE)
    html, ok, reason = inflate_payload(_payload(packed[: len(packed) // 2]))
    assert (ok, reason) == (False, "truncated") and PAGE.decode().startswith(html) and len(html) > 0
    corrupt = packed[:200] + bytes(b ^ 0x55 for b in packed[200:260]) + packed[260:]
    html, ok, reason = inflate_payload(_payload(corrupt))
    # Deflate has no per-block checksum: bytes inflated before the error may
    # already be garbage, but the text before the damaged bytes is intact.
    readable = zlib.decompressobj()
    try:
        expected = readable.decompress(corrupt)
    except zlib.error:
        expected = None
    assert not ok and reason == "corrupt" and expected is None
    assert html[:100] == PAGE.decode()[:100]
    assert inflate_payload("") == ("", False, "empty_payload")
    assert inflate_payload(None) == ("", False, "empty_payload")
    assert inflate_payload("not base64!") == ("", False, "not_base64")
    assert inflate_payload(_payload(b"plain text, not zlib")) == ("", False, "bad_header")


def test_invalid_utf8_is_replaced():
    latin1 = "café".encode("latin-1")
    assert inflate_payload(_payload(zlib.compress(latin1))) == ("caf�", True, None)


def test_decode_pages_keeps_one_row_per_fetch(spark):
    rows = [
        (1, _payload(zlib.compress(b"<a href=\"/a\">")), "2026-03-01 00:00:00"),
        (1, _payload(zlib.compress(b"<a href=\"/a\">")), "2026-03-01 00:00:00"),
        (2, "", "2026-03-01 01:00:00"),
    ]
    crawl = spark.createDataFrame(rows, "doc_id long, payload string, fetched_at string").selectExpr(
        "doc_id", "payload", "cast(fetched_at as timestamp) as fetched_at"
    )
    got = sorted((r.doc_id, r.html, r.decode_ok) for r in decode_pages(crawl).collect())
    assert got == [(1, '<a href="/a">', True), (2, "", False)]


def test_payloads_reach_python_in_small_batches(spark):
    spark.conf.unset(BATCH_SETTING)
    decode_payload(F.col("payload"))
    assert spark.conf.get(BATCH_SETTING) == "4m"


def test_a_filter_on_decoded_pages_does_not_decode_again(spark):
    crawl = spark.createDataFrame([(1, _payload(zlib.compress(b'<a href="/a">')))], "doc_id long, payload string")
    pages = decode(crawl)
    for df in (pages.where("decode_ok"), extract_hrefs(pages)):
        assert df.count() == 1
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert plan.count("ArrowEvalPython") == 1
