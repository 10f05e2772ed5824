"""Jobs that read or write the line-oriented text formats of the graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.context import cut_lineage, new_run_dir
from linkrank.operators import ranking as R
from linkrank.sources import text as T
from linkrank.sources.tables import read_table

ITERATIONS = 10


def _parsed(spark: SparkSession, tables: str, run_dir: str) -> DataFrame:
    """Parse the saved text graph, writing bad lines, unchanged, to quarantine."""
    parsed, bad = T.parse_graph_lines(read_table(spark, tables, "graph_text"), "line")
    bad.write.parquet(f"{run_dir}/quarantine")
    return parsed


def parse_graph_text(spark: SparkSession, tables: str) -> DataFrame:
    """Typed rows ``(id, rank, neighbors)`` of the saved text graph file."""
    run_dir = new_run_dir(spark, "parse_graph_text")
    parsed = _parsed(spark, tables, run_dir)
    parsed.write.parquet(f"{run_dir}/parsed")
    return spark.read.parquet(f"{run_dir}/parsed").select("id", "rank", "neighbors")


def read_hits_lines(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Typed rows ``(id, score, neighbors)`` of saved HITS state in ``lines(line)``.

    Lines saved before the first round have no score and get 1, the score that
    HITS starts from.  Bad lines go, unchanged, to a quarantine table.
    """
    parsed, bad = T.parse_state_lines(lines, layout="hits")
    bad.write.parquet(f"{new_run_dir(spark, 'read_hits_text')}/quarantine")
    return parsed.select("id", F.coalesce("score", F.lit(1.0)).alias("score"), "neighbors")


def hits_from_text(spark: SparkSession, tables: str) -> DataFrame:
    """Ten unnormalised HITS rounds on the saved text graph, from 1 everywhere."""
    run_dir = new_run_dir(spark, "hits_from_text")
    edges = T.parsed_graph_edges(_parsed(spark, tables, run_dir))

    def store(k: int, state: DataFrame) -> DataFrame:
        state.write.parquet(f"{run_dir}/round_{k}")
        return spark.read.parquet(f"{run_dir}/round_{k}")

    return R.hits(edges, ITERATIONS, store=store)


def _read_keyed(spark: SparkSession, tables: str, name: str, value: str) -> DataFrame:
    rows, bad = T.parse_keyed_lines(read_table(spark, tables, name), value)
    bad.write.parquet(f"{new_run_dir(spark, f'read_{name}')}/quarantine")
    return rows


def read_crawl_text(spark: SparkSession, tables: str) -> DataFrame:
    """A crawl dump of text lines in the layout of ``crawl_dump``; lines that
    do not parse go to a quarantine table."""
    return _read_keyed(spark, tables, "crawl_text", "payload").withColumn("fetched_at", F.lit(None).cast("timestamp"))


def read_doc_url_text(spark: SparkSession, tables: str) -> DataFrame:
    """A page-URL log of text lines in the layout of ``doc_urls``, every row
    kept; lines that do not parse go to a quarantine table."""
    return _read_keyed(spark, tables, "doc_url_text", "url")


def link_rank_from_text(spark: SparkSession, tables: str) -> DataFrame:
    """Ten link rank iterations on the saved text graph, from the saved ranks."""
    run_dir = new_run_dir(spark, "link_rank_from_text")
    parsed = cut_lineage(_parsed(spark, tables, run_dir))

    def store(k: int, state: DataFrame) -> DataFrame:
        state.write.parquet(f"{run_dir}/iteration_{k}")
        return spark.read.parquet(f"{run_dir}/iteration_{k}")

    return R.link_rank(T.parsed_graph_edges(parsed), ITERATIONS, initial=parsed.select("id", "rank"), store=store)


def write_reverse_adjacency_text(spark: SparkSession, tables: str) -> DataFrame:
    """The transposed saved graph written as adjacency text lines."""
    path = f"{new_run_dir(spark, 'reverse_adjacency_text')}/graph"
    T.write_reverse_adjacency(read_table(spark, tables, "link_edges"), path)
    return _read_lines(spark, path)


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(F.col("value").alias("line"))


def write_adjacency_text(spark: SparkSession, tables: str) -> DataFrame:
    """The saved graph written as adjacency text lines (``HANG`` for empty lists)."""
    path = f"{new_run_dir(spark, 'adjacency_text')}/graph"
    T.write_adjacency(read_table(spark, tables, "link_edges"), path)
    return _read_lines(spark, path)


def write_url_dictionary_text(spark: SparkSession, tables: str) -> DataFrame:
    """The saved URL dictionary written as ``id TAB url`` lines."""
    path = f"{new_run_dir(spark, 'dictionary_text')}/urls"
    T.write_url_table(read_table(spark, tables, "url_dictionary"), path)
    return _read_lines(spark, path)
