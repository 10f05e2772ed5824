"""Fixed schemas of the crawl and graph tables, and their Parquet readers.

Reading with an explicit schema skips inference and keeps column pruning and
predicate pushdown at the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    # One row per fetch: the page as base64 text of a zlib stream.
    "crawl_dump": T.StructType(
        [
            T.StructField("doc_id", T.LongType()),
            T.StructField("payload", T.StringType()),
            T.StructField("fetched_at", T.TimestampType()),
        ]
    ),
    # Raw page URL of each document, as logged.
    "doc_urls": T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("url", T.StringType())]),
    # Vertex id of each canonical URL.
    "url_dictionary": T.StructType([T.StructField("id", T.LongType()), T.StructField("url", T.StringType())]),
    # One row per edge; a NULL dst marks a vertex without out-links.
    "link_edges": T.StructType([T.StructField("src", T.LongType()), T.StructField("dst", T.LongType())]),
    # Saved link rank state.
    "rank_checkpoint": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("rank", T.DoubleType()),
            T.StructField("iteration", T.IntegerType()),
        ]
    ),
    # Saved HITS state, unnormalised.
    "hits_checkpoint": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("authority", T.DoubleType()),
            T.StructField("hub", T.DoubleType()),
            T.StructField("round", T.IntegerType()),
        ]
    ),
    # A saved adjacency text file, one line per row.
    "graph_text": T.StructType([T.StructField("line", T.StringType())]),
    # Text dumps of the crawl and of the page-URL log, one line per row.
    "crawl_text": T.StructType([T.StructField("line", T.StringType())]),
    "doc_url_text": T.StructType([T.StructField("line", T.StringType())]),
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its fixed schema."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)
