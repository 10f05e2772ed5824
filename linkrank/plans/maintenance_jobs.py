"""Upsert jobs: keep the crawl snapshot, the URL dictionary and the edge table
current as new fetches arrive.  Each job writes a new version of its table
under a fresh run folder; the previous version is never modified."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.context import new_run_dir
from linkrank.operators import crawl as C
from linkrank.operators import ranking as R
from linkrank.operators import upserts as U
from linkrank.sources.tables import read_table


def latest_crawl_snapshot(spark: SparkSession, tables: str, stored: DataFrame | None = None) -> DataFrame:
    """Merge the crawl into a snapshot holding each document's latest fetch.

    ``stored`` is the snapshot so far, such as
    ``current_table(spark, "crawl_snapshot", "snapshot")``; without it a new one starts.
    """
    run_dir = new_run_dir(spark, "crawl_snapshot")
    merged = U.merge_snapshot(U.empty_snapshot(spark) if stored is None else stored, read_table(spark, tables, "crawl_dump"))
    merged.write.parquet(f"{run_dir}/snapshot")
    return U.snapshot_view(spark.read.parquet(f"{run_dir}/snapshot"))


def _extended(spark: SparkSession, tables: str, run_dir: str) -> tuple[C.LinkExtraction, DataFrame]:
    chain = C.extract_links(read_table(spark, tables, "crawl_dump"), read_table(spark, tables, "doc_urls"))
    chain.pages.write.parquet(f"{run_dir}/pages")
    chain.links.write.parquet(f"{run_dir}/links")
    pages = spark.read.parquet(f"{run_dir}/pages")
    links = spark.read.parquet(f"{run_dir}/links")
    chain.pages, chain.links = pages, links
    vocabulary = C.url_vocabulary(pages, links)
    extended = U.extend_dictionary(read_table(spark, tables, "url_dictionary"), vocabulary)
    extended.write.parquet(f"{run_dir}/url_dictionary")
    return chain, spark.read.parquet(f"{run_dir}/url_dictionary")


def extend_url_dictionary(spark: SparkSession, tables: str) -> DataFrame:
    """The saved dictionary plus fresh ids for the crawl's new URLs."""
    _, extended = _extended(spark, tables, new_run_dir(spark, "extend_url_dictionary"))
    return extended.select("id", "url", "is_new")


def _merged(spark: SparkSession, tables: str, run_dir: str) -> tuple[DataFrame, DataFrame]:
    chain, extended = _extended(spark, tables, run_dir)
    merged = U.merge_out_links(read_table(spark, tables, "link_edges"), extended, chain.pages, chain.links)
    merged.write.parquet(f"{run_dir}/link_edges")
    return spark.read.parquet(f"{run_dir}/link_edges").select("src", "dst"), extended


def merge_crawl_into_graph(spark: SparkSession, tables: str) -> DataFrame:
    """The saved edge table with the recrawled pages' out-links replaced."""
    return _merged(spark, tables, new_run_dir(spark, "merge_crawl_into_graph"))[0]


def rerank_after_recrawl(spark: SparkSession, tables: str) -> DataFrame:
    """Merge a recrawl into the saved dictionary and graph, and rank the result:
    every vertex with its URL, whether the recrawl brought it, and its rank."""
    run_dir = new_run_dir(spark, "rerank_after_recrawl")
    edges, dictionary = _merged(spark, tables, run_dir)
    ranks = R.link_rank(edges).join(dictionary, "id", "left")
    ranks.select("id", "url", F.coalesce("is_new", F.lit(False)).alias("is_new"), "rank").write.parquet(f"{run_dir}/ranks")
    return spark.read.parquet(f"{run_dir}/ranks")
