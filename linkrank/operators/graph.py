"""Graph operators over an edge table in the saved-graph layout.

The layout is ``(src, dst)`` with one row per edge, where a row with a NULL
``dst`` only says that ``src`` is a vertex.  Vertices are every ``src`` and
every non-NULL ``dst``; repeated rows are parallel edges and self-loops count.

Degrees and lists are computed in one shuffle each: every edge row emits a
contribution for both of its ends and a single grouping adds them up, with
partial aggregation before the shuffle so that a heavily linked vertex sends
one partial row per map task rather than one row per edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.context import cut_lineage
from linkrank.functions.urls import url_host_text


def edges_only(link_edges: DataFrame) -> DataFrame:
    """``(src, dst)`` rows that are edges (non-NULL ``dst``)."""
    return link_edges.filter(F.col("dst").isNotNull()).select("src", "dst")


def edge_table(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Saved-graph layout of a vertex table ``(id)`` and an edge table ``(src, dst)``."""
    markers = vertices.select(F.col("id").alias("src"), F.lit(None).cast("long").alias("dst"))
    return edges.select("src", "dst").unionByName(markers)


def graph_vertices(link_edges: DataFrame) -> DataFrame:
    """Every vertex once: each ``src`` and each non-NULL ``dst``."""
    ends = link_edges.select(F.col("src").alias("id")).unionByName(
        link_edges.filter(F.col("dst").isNotNull()).select(F.col("dst").alias("id"))
    )
    return ends.distinct()


def vertex_degrees(link_edges: DataFrame) -> DataFrame:
    """``(id, out_degree, in_degree)`` for every vertex, zeros included."""
    src_side = link_edges.select(
        F.col("src").alias("id"),
        F.col("dst").isNotNull().cast("long").alias("out_degree"),
        F.lit(0).cast("long").alias("in_degree"),
    )
    dst_side = link_edges.filter(F.col("dst").isNotNull()).select(
        F.col("dst").alias("id"), F.lit(0).cast("long").alias("out_degree"), F.lit(1).cast("long").alias("in_degree")
    )
    return (
        src_side.unionByName(dst_side)
        .groupBy("id")
        .agg(F.sum("out_degree").alias("out_degree"), F.sum("in_degree").alias("in_degree"))
    )


def out_degrees(link_edges: DataFrame) -> DataFrame:
    """``(id, out_degree, dangling)``; ``dangling`` when a vertex has no out-edge."""
    return vertex_degrees(link_edges).select(
        "id", "out_degree", (F.col("out_degree") == 0).alias("dangling")
    )


def in_degrees(link_edges: DataFrame) -> DataFrame:
    """``(id, in_degree)`` for every vertex, 0 when nothing links to it."""
    return vertex_degrees(link_edges).select("id", "in_degree")


def _grouped_lists(link_edges: DataFrame, owner: str, member: str, name: str) -> DataFrame:
    """One row per vertex with the sorted ``member`` ends of its edges, as seen
    from the ``owner`` end.  The other end of each edge gets an empty row."""
    own = link_edges.select(F.col(owner).alias("id"), F.col(member).alias("_n")).filter(F.col("id").isNotNull())
    other = link_edges.select(F.col(member).alias("id"), F.lit(None).cast("long").alias("_n")).filter(
        F.col("id").isNotNull()
    )
    return own.unionByName(other).groupBy("id").agg(F.sort_array(F.collect_list("_n")).alias(name))


def adjacency_lists(link_edges: DataFrame) -> DataFrame:
    """``(id, neighbors)``: ascending out-neighbours, one entry per parallel
    edge, an empty list for vertices without out-edges."""
    return _grouped_lists(link_edges, "src", "dst", "neighbors")


def reverse_graph(link_edges: DataFrame) -> DataFrame:
    """``(id, in_neighbors)``: the transposed lists, every vertex kept."""
    return _grouped_lists(link_edges, "dst", "src", "in_neighbors")


def reverse_edges(link_edges: DataFrame) -> DataFrame:
    """The transposed edge table in the saved-graph layout, every vertex kept."""
    vertices = graph_vertices(link_edges)
    edges = edges_only(link_edges).select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return edge_table(vertices, edges)


def dense_index(df: DataFrame, col: str, id_col: str = "id") -> DataFrame:
    """Number the distinct values of ``col`` from 0 in ascending binary order.

    Equals ``row_number() over (order by col) - 1`` without a single-partition
    sort: values are range-partitioned and sorted within partitions, the
    result is checkpointed so the sampled range bounds cannot change, and each
    partition adds the row count of the partitions before it.  The offsets
    table has one row per partition, so broadcasting it is bounded.
    """
    values = df.select(col).filter(F.col(col).isNotNull()).distinct()
    ranged = cut_lineage(values.repartitionByRange(col).sortWithinPartitions(col))
    local = ranged.select(
        col,
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    local = local.withColumn("_pos", F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33))
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return local.join(F.broadcast(offsets), "_part").select((F.col("_offset") + F.col("_pos")).alias(id_col), col)


def build_url_index(urls: DataFrame) -> DataFrame:
    """``(id, url)``: distinct URLs numbered densely from 0 in binary order."""
    return dense_index(urls, "url")


def filter_site(df: DataFrame, site: str, col: str = "url") -> DataFrame:
    """Rows whose URL host contains ``site`` (subdomains and longer names pass)."""
    return df.filter(F.coalesce(url_host_text(F.col(col)).contains(site), F.lit(False)))


def smallest_id_per_url(dictionary: DataFrame) -> DataFrame:
    """``(url, id)`` with the smallest id of each URL stored more than once."""
    return dictionary.groupBy("url").agg(F.min("id").alias("id"))


def encode_edges(links: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``(doc_id, src, dst)``: both URLs of each link replaced by their ids.

    Links whose page or target has no id are dropped.  The ids are stored
    first: joined with a stored table, and not with a grouping, adaptive
    execution can split the links to a popular URL over several tasks.
    """
    ids = cut_lineage(smallest_id_per_url(dictionary))
    by_src = links.join(ids.select(F.col("url").alias("src_url"), F.col("id").alias("src")), "src_url")
    both = by_src.join(ids.select(F.col("url").alias("dst_url"), F.col("id").alias("dst")), "dst_url")
    return both.select("doc_id", "src", "dst")


def vertex_hosts(link_edges: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``(id, host)`` for every vertex; ``host`` NULL without a dictionary row."""
    hosts = dictionary.select("id", url_host_text(F.col("url")).alias("host"))
    return graph_vertices(link_edges).join(hosts, "id", "left")
