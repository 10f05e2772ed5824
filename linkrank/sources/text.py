"""Line-oriented text formats of the link-analysis jobs.

* crawl dump: ``doc_id TAB base64(zlib(html))``
* URL table (page URLs or a dictionary): ``id TAB url``
* adjacency: ``id TAB n1 n2 ...`` or ``id TAB HANG`` for an empty list
* link rank state: ``id TAB rank TAB neighbours``; a two-field line has no rank
* HITS state: ``id TAB neighbours TAB score`` (the list ends with a space)

Readers use ``spark.read.text`` and column functions, never the CSV reader,
whose quoting rules would alter URLs.  Writers take a ``mode`` so that only
the caller decides whether an existing folder may be replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.graph import adjacency_lists, edge_table, reverse_edges

# Word written instead of an empty neighbour list.
EMPTY_LIST = "HANG"

_DIGITS = r"^[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_keyed_lines(lines: DataFrame, value: str, col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Split ``number TAB text`` lines into ``(doc_id, <value>)`` rows.

    Returns the rows and the lines that do not parse, unchanged.  One carriage
    return at the end is dropped and fields after the second are ignored.
    """
    fields = F.split(F.regexp_replace(F.col(col), r"\r\z", ""), "\t")
    number = F.when(fields[0].rlike(r"^[+-]?[0-9]+\z"), fields[0].try_cast("long"))
    staged = lines.select(F.col(col).alias("_line"), F.when(F.size(fields) >= 2, number).alias("doc_id"), F.get(fields, 1).alias(value))
    return staged.where("doc_id is not null").select("doc_id", value), staged.where("doc_id is null").select(F.col("_line").alias(col))


def parse_state_lines(lines: DataFrame, col: str = "line", layout: str = "rank") -> tuple[DataFrame, DataFrame]:
    """Parse adjacency lines and saved link rank or HITS state.

    Returns ``(parsed, bad)``: ``parsed(id, score, neighbors)`` with one row per
    id, and the bad lines unchanged.  A line has 2 fields (id, neighbours) or 3,
    with the score before the neighbours (``layout="rank"``) or behind them
    (``"hits"``).  It is valid with a decimal id within 64 bits, a finite
    decimal score, and ``HANG`` or space-separated decimal ids as neighbours
    (empty tokens skipped).  A two-field line has no score.  When valid lines
    share an id, the greatest line wins.  Spaces, tabs and carriage returns at
    the end of ``"rank"`` lines are ignored.
    """
    if layout not in ("rank", "hits"):
        raise ValueError(f"unknown layout {layout!r}")
    text = F.regexp_replace(F.col("_line"), r"[ \t\r]+$", "") if layout == "rank" else F.col("_line")
    fields = F.split(F.col("_text"), "\t")
    nfields = F.size(F.col("_fields"))
    id_text = F.col("_fields")[0]
    score_text = F.when(nfields == 3, F.col("_fields")[1 if layout == "rank" else 2])
    list_text = F.rtrim(F.element_at(F.col("_fields"), -1) if layout == "rank" else F.get(F.col("_fields"), 1))
    tokens = F.filter(F.split(list_text, " "), lambda t: t != "")
    score_value = score_text.try_cast("double")
    staged = (
        lines.select(F.col(col).alias("_line"))
        .withColumn("_text", text)
        .withColumn("_fields", fields)
        .withColumn("_tokens", F.when(list_text == EMPTY_LIST, F.array().cast("array<string>")).otherwise(tokens))
    )
    ids_ok = F.forall(F.col("_tokens"), lambda t: t.rlike(_DIGITS) & t.try_cast("long").isNotNull())
    valid = (
        ((nfields == 2) | (nfields == 3))
        & id_text.rlike(_DIGITS)
        & id_text.try_cast("long").isNotNull()
        & F.when(
            nfields == 3,
            score_text.rlike(_DECIMAL) & ~F.isnan(score_value) & (F.abs(score_value) < F.lit(float("inf"))),
        ).otherwise(F.lit(True))
        & ((list_text == EMPTY_LIST) | ((F.size(F.col("_tokens")) > 0) & ids_ok))
    )
    staged = staged.withColumn("_valid", F.coalesce(valid, F.lit(False)))
    good = staged.filter(F.col("_valid")).select(
        id_text.cast("long").alias("id"),
        F.struct(
            F.col("_text").alias("line"),
            score_value.alias("score"),
            F.transform(F.col("_tokens"), lambda t: t.cast("long")).alias("neighbors"),
        ).alias("_row"),
    )
    parsed = good.groupBy("id").agg(F.max("_row").alias("_row")).select("id", "_row.score", "_row.neighbors")
    return parsed, staged.filter(~F.col("_valid")).select(F.col("_line").alias(col))


def parse_graph_lines(lines: DataFrame, col: str = "line") -> tuple[DataFrame, DataFrame]:
    """``(id, rank, neighbors)`` of adjacency or link rank state lines, and the bad ones."""
    parsed, bad = parse_state_lines(lines, col)
    return parsed.withColumnRenamed("score", "rank"), bad


def parsed_graph_edges(parsed: DataFrame) -> DataFrame:
    """Saved-graph layout ``(src, dst)`` of parsed lines: one edge per
    neighbour entry, and every listed or named id as a vertex."""
    edges = parsed.select(F.col("id").alias("src"), F.explode("neighbors").alias("dst"))
    vertices = parsed.select("id").unionByName(edges.select(F.col("dst").alias("id"))).distinct()
    return edge_table(vertices, edges)


def read_adjacency(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """``(edge_table, bad_lines)`` of an adjacency or link rank-state text folder."""
    parsed, bad = parse_graph_lines(spark.read.text(path), "value")
    return parsed_graph_edges(parsed), bad


def read_scores(spark: SparkSession, path: str, layout: str = "rank") -> tuple[DataFrame, DataFrame]:
    """``(id, score, neighbors)`` of a folder of saved link rank or HITS state, and
    its bad lines."""
    return parse_state_lines(spark.read.text(path).withColumnRenamed("value", "line"), "line", layout)


def url_table_lines(table: DataFrame) -> DataFrame:
    """``line`` = ``id TAB url`` for each row, the URL exactly as stored."""
    return table.select(F.concat(F.col("id").cast("string"), F.lit("\t"), F.col("url")).alias("line"))


def adjacency_lines(link_edges: DataFrame) -> DataFrame:
    """``line`` = ``id TAB n1 n2 ...`` (ascending, copies kept) or ``id TAB HANG``."""
    lists = adjacency_lists(link_edges)
    return lists.select(
        F.concat(
            F.col("id").cast("string"),
            F.lit("\t"),
            F.when(F.size("neighbors") == 0, F.lit(EMPTY_LIST)).otherwise(
                F.array_join(F.transform("neighbors", lambda n: n.cast("string")), " ")
            ),
        ).alias("line")
    )


def score_lines(scores: DataFrame, link_edges: DataFrame, layout: str = "rank", col: str = "rank") -> DataFrame:
    """Saved-state lines of ``scores(id, <col>)`` with each vertex's out-list.

    link rank: ``id TAB score TAB list``; HITS: ``id TAB list TAB score`` where
    the list ends with a space.  Empty lists are written as ``HANG``.
    """
    lists = adjacency_lists(link_edges)
    text = F.when(F.size("neighbors") == 0, F.lit(EMPTY_LIST)).otherwise(
        F.array_join(F.transform("neighbors", lambda n: n.cast("string")), " ")
    )
    joined = scores.join(lists, "id", "left").withColumn(
        "neighbors", F.coalesce(F.col("neighbors"), F.array().cast("array<long>"))
    )
    score = F.col(col).cast("string")
    if layout == "rank":
        parts = [F.col("id").cast("string"), F.lit("\t"), score, F.lit("\t"), text]
    elif layout == "hits":
        parts = [F.col("id").cast("string"), F.lit("\t"), text, F.lit(" \t"), score]
    else:
        raise ValueError(f"unknown layout {layout!r}")
    return joined.select(F.concat(*parts).alias("line"))


def write_reverse_adjacency(link_edges: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a graph as lines that list the vertices linking to each one."""
    write_adjacency(reverse_edges(link_edges), path, mode)


def write_lines(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a ``line`` column as a text folder."""
    lines.select("line").write.mode(mode).text(path)


def write_url_table(table: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``(id, url)`` as ``id TAB url`` lines."""
    write_lines(url_table_lines(table), path, mode)


def write_adjacency(link_edges: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a graph as adjacency lines with ``HANG`` for empty lists."""
    write_lines(adjacency_lines(link_edges), path, mode)


def write_scores(
    scores: DataFrame, link_edges: DataFrame, path: str, layout: str = "rank", col: str = "rank", mode: str = "errorifexists"
) -> None:
    """Write saved-state lines (see :func:`score_lines`)."""
    write_lines(score_lines(scores, link_edges, layout, col), path, mode)
