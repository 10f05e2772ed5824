"""Crawl operators: from stored fetches to canonical links.

All operators take and return DataFrames.  The chain keyed by ``doc_id``
(latest fetch, page URL, decoding, matching, resolving, per-document
de-duplication) is partitioned once by ``doc_id``; every later step keeps
that partitioning, so the crawl's payloads cross the network once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.codec import decode_payload
from linkrank.functions.links import (
    captured_href,
    captured_href_sql,
    is_mail_link,
    is_mail_link_sql,
    link_matches,
    link_matches_sql,
)
from linkrank.functions.urls import resolve_href_sql, with_canonical_url, with_resolved_href


def distinct_fetches(crawl: DataFrame) -> DataFrame:
    """One row per ``(doc_id, fetched_at)``; rows equal on that key are copies."""
    return crawl.dropDuplicates(["doc_id", "fetched_at"])


def latest_fetches(crawl: DataFrame) -> DataFrame:
    """Each document's fetch with the greatest ``fetched_at``.

    ``row_number() = 1`` lets Spark keep only each partition's best row per
    document before the shuffle, so repeated fetches are not all moved.
    """
    w = Window.partitionBy("doc_id").orderBy(F.col("fetched_at").desc())
    return crawl.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def decode(fetches: DataFrame, keep_reason: bool = False) -> DataFrame:
    """Replace ``payload`` by ``html`` and ``decode_ok`` (and ``decode_reason``)."""
    decoded = fetches.withColumn("_decoded", decode_payload(F.col("payload")))
    cols = [c for c in fetches.columns if c != "payload"]
    out = [*cols, F.col("_decoded.html").alias("html"), F.col("_decoded.decode_ok").alias("decode_ok")]
    if keep_reason:
        out.append(F.col("_decoded.reason").alias("decode_reason"))
    return decoded.select(*out)


def decode_pages(crawl: DataFrame) -> DataFrame:
    """Every distinct fetch decoded: ``doc_id, fetched_at, html, decode_ok``."""
    return decode(distinct_fetches(crawl)).select("doc_id", "fetched_at", "html", "decode_ok")


def extract_hrefs(pages: DataFrame) -> DataFrame:
    """One row per link match: the page's other columns plus ``match_no``
    (1-based), ``anchor`` (the whole match) and ``href`` (the capture)."""
    others = [c for c in pages.columns if c not in ("html",)]
    exploded = pages.select(*others, F.posexplode(link_matches(F.col("html"))).alias("_pos", "anchor"))
    return exploded.select(
        *others,
        (F.col("_pos") + 1).cast("int").alias("match_no"),
        "anchor",
        captured_href(F.col("anchor")).alias("href"),
    )


def drop_mail_links(hrefs: DataFrame) -> DataFrame:
    """Drop matches whose whole text contains ``mailto:``."""
    return hrefs.filter(~is_mail_link(F.col("anchor")))


def canonicalize_page_urls(doc_urls: DataFrame) -> DataFrame:
    """Distinct ``(doc_id, url)`` rows with their ``canonical_url`` (NULL when rejected)."""
    return with_canonical_url(doc_urls.select("doc_id", "url").distinct(), "url", "canonical_url")


def page_url_per_document(doc_urls: DataFrame) -> DataFrame:
    """``(doc_id, url)``: the greatest non-NULL canonical URL of each document."""
    canon = with_canonical_url(doc_urls.select("doc_id", "url"), "url", "_canonical")
    best = canon.groupBy("doc_id").agg(F.max("_canonical").alias("url"))
    return best.filter(F.col("url").isNotNull())


def attach_page_urls(
    fetches: DataFrame, doc_urls: DataFrame, on_missing: str = "reject"
) -> tuple[DataFrame, DataFrame]:
    """Give each fetch its document's canonical page URL.

    Returns ``(attached, rejects)``: fetches with a ``url`` column, and the
    fetches of documents that have no valid page URL.  With
    ``on_missing="error"`` a document without one fails the job instead.
    """
    if on_missing not in ("reject", "error"):
        raise ValueError(f"on_missing must be 'reject' or 'error', not {on_missing!r}")
    urls = page_url_per_document(doc_urls)
    if on_missing == "error":
        checked = fetches.join(urls, "doc_id", "left").withColumn(
            "url",
            F.when(F.col("url").isNull(), F.raise_error(F.concat(F.lit("no valid page URL for document "), F.col("doc_id").cast("string"))))
            .otherwise(F.col("url")),
        )
        return checked, fetches.limit(0)
    attached = fetches.join(urls, "doc_id", "inner")
    rejects = fetches.join(urls, "doc_id", "left_anti")
    return attached, rejects


def drop_invalid_urls(df: DataFrame, col: str) -> DataFrame:
    """Rows whose URL in ``col`` parses as a URI with a host."""
    return df.filter(F.try_parse_url(F.col(col), F.lit("HOST")).isNotNull())


def resolve_links(matches: DataFrame) -> DataFrame:
    """Add ``dst_url``: each href made absolute against ``src_url`` and canonical."""
    return with_resolved_href(matches, "href", "src_url", "dst_url")


def distinct_links(resolved: DataFrame) -> DataFrame:
    """One row per ``(doc_id, dst_url)`` with a resolved target, from per-match rows."""
    return resolved.filter(F.col("dst_url").isNotNull()).select("doc_id", "src_url", "dst_url").distinct()


def page_targets(html: str, page_url: str) -> Column:
    """Distinct resolved targets of a page, as an array, in first-seen order.

    ``html`` and ``page_url`` are column names.  Matching, mail filtering,
    resolving and de-duplication run inside the row, so a page's links need
    no grouping: after decoding (whose Python step hides the ``doc_id``
    partitioning from the planner) no shuffle is needed, and a stream needs
    no state.
    """
    kept = f"filter({link_matches_sql(f'`{html}`')}, u_m -> NOT {is_mail_link_sql('u_m')})"
    resolved = f"transform({kept}, u_k -> {resolve_href_sql(captured_href_sql('u_k'), f'`{page_url}`')})"
    return F.expr(f"array_distinct(filter({resolved}, u_d -> u_d IS NOT NULL))")


def page_links(decoded: DataFrame) -> DataFrame:
    """``(doc_id, src_url, dst_url)``: one row per decoded page and distinct target."""
    return decoded.select(
        "doc_id", "src_url", F.explode(page_targets("html", "src_url")).alias("dst_url")
    )


def url_vocabulary(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Distinct URLs known to the crawl: page URLs and every link target."""
    return pages.select("url").unionByName(links.select(F.col("dst_url").alias("url"))).distinct()


@dataclass
class LinkExtraction:
    """The link-extraction chain over a crawl, as lazily built DataFrames."""

    latest: DataFrame  # doc_id, payload, fetched_at
    pages: DataFrame  # doc_id, url, fetched_at: documents with a page URL
    rejects: DataFrame  # doc_id, payload, fetched_at: documents without one
    decoded: DataFrame  # pages decoded: doc_id, fetched_at, src_url, html, decode_ok
    matches: DataFrame  # doc_id, fetched_at, src_url, decode_ok, match_no, anchor, href
    resolved: DataFrame  # kept matches with dst_url
    links: DataFrame  # doc_id, src_url, dst_url: distinct targets per fetch


def extract_links(crawl: DataFrame, doc_urls: DataFrame, fetches: DataFrame | None = None) -> LinkExtraction:
    """Build the chain: latest fetch, page URL, decode, match, resolve, de-duplicate.

    ``fetches`` overrides the latest-fetch choice (for example every fetch of a
    stream batch).  Documents without a page URL are never decoded.
    """
    latest = latest_fetches(crawl) if fetches is None else fetches
    attached, rejects = attach_page_urls(latest, doc_urls)
    decoded = decode(attached.withColumnRenamed("url", "src_url"))
    matches = extract_hrefs(decoded)
    resolved = resolve_links(drop_mail_links(matches))
    return LinkExtraction(
        latest=latest,
        pages=attached.select("doc_id", "url", "fetched_at"),
        rejects=rejects,
        decoded=decoded,
        matches=matches,
        resolved=resolved,
        links=page_links(decoded),
    )
