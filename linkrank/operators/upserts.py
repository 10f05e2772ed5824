"""Incremental maintenance of the crawl snapshot, the URL dictionary and the
edge table.

Each merge reads the stored table and a batch and returns the new table,
which callers write as a new version; nothing is updated in place, so a
failed merge leaves the previous version intact and a rerun is safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import dense_index, encode_edges, smallest_id_per_url

SNAPSHOT_COLUMNS = ["doc_id", "fetched_at", "payload", "fetch_times"]


def empty_snapshot(spark) -> DataFrame:
    """A snapshot with no documents."""
    return spark.createDataFrame(
        [], "doc_id long, fetched_at timestamp, payload string, fetch_times array<timestamp>"
    )


def snapshot_batch(fetches: DataFrame) -> DataFrame:
    """A batch of fetches reduced to one row per document: its latest fetch
    and the set of its fetch times (equal keys are copies)."""
    return fetches.groupBy("doc_id").agg(
        F.max("fetched_at").alias("fetched_at"),
        F.max_by("payload", "fetched_at").alias("payload"),
        F.array_sort(F.collect_set("fetched_at")).alias("fetch_times"),
    )


def merge_snapshot(snapshot: DataFrame, fetches: DataFrame) -> DataFrame:
    """Upsert a batch of fetches into a snapshot keyed by ``doc_id``.

    A stored row is replaced only by a strictly later fetch, and the fetch
    times are a set union, so merging is order-independent and merging the
    same batch twice changes nothing.
    """
    batch = snapshot_batch(fetches.select("doc_id", "fetched_at", "payload"))
    old = snapshot.select([F.col(c).alias(f"_o_{c}") for c in SNAPSHOT_COLUMNS])
    joined = old.join(batch, F.col("_o_doc_id") == F.col("doc_id"), "full")
    newer = F.col("_o_fetched_at").isNull() | (F.col("fetched_at") > F.col("_o_fetched_at"))
    take_new = F.col("doc_id").isNotNull() & newer
    return joined.select(
        F.coalesce(F.col("_o_doc_id"), F.col("doc_id")).alias("doc_id"),
        F.when(take_new, F.col("fetched_at")).otherwise(F.col("_o_fetched_at")).alias("fetched_at"),
        F.when(take_new, F.col("payload")).otherwise(F.col("_o_payload")).alias("payload"),
        F.array_sort(
            F.array_union(
                F.coalesce(F.col("_o_fetch_times"), F.array().cast("array<timestamp>")),
                F.coalesce(F.col("fetch_times"), F.array().cast("array<timestamp>")),
            )
        ).alias("fetch_times"),
    )


def snapshot_view(snapshot: DataFrame) -> DataFrame:
    """``(doc_id, fetched_at, payload, fetches)`` of a snapshot."""
    return snapshot.select("doc_id", "fetched_at", "payload", F.size("fetch_times").cast("long").alias("fetches"))


def extend_dictionary(dictionary: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add the vocabulary's new URLs to a dictionary.

    Old rows keep their ids (``is_new`` false); each URL not stored gets
    ``M + rank``, its 1-based rank among the new URLs in binary order, where
    ``M`` is the largest stored id.
    """
    top = dictionary.agg(F.max("id")).collect()[0][0]
    base = -1 if top is None else int(top)
    new_urls = vocabulary.select("url").join(dictionary.select("url"), "url", "left_anti")
    numbered = dense_index(new_urls, "url", "_idx").select(
        (F.col("_idx") + F.lit(base + 1)).alias("id"), "url", F.lit(True).alias("is_new")
    )
    return dictionary.select("id", "url", F.lit(False).alias("is_new")).unionByName(numbered)


def merge_out_links(link_edges: DataFrame, dictionary: DataFrame, pages: DataFrame, links: DataFrame) -> DataFrame:
    """Replace the out-links of recrawled pages in an edge table.

    ``pages(url)`` are the recrawled page URLs and ``links(src_url, dst_url)``
    their links, one row per document and target.  Ids come from
    ``dictionary``, the smallest id where a URL has two.  Rows of other
    sources stay unchanged; a recrawled page without links keeps a
    ``(src, NULL)`` marker row.
    """
    ids = smallest_id_per_url(dictionary)
    recrawled = pages.select("url").distinct().join(ids, "url").select(F.col("id").alias("src"))
    kept = link_edges.join(recrawled, "src", "left_anti").select("src", "dst")
    encoded = encode_edges(links.select(F.lit(None).alias("doc_id"), "src_url", "dst_url"), dictionary).select("src", "dst")
    no_links = recrawled.join(encoded.select("src").distinct(), "src", "left_anti").select(
        "src", F.lit(None).cast("long").alias("dst")
    )
    return kept.unionByName(encoded).unionByName(no_links)
