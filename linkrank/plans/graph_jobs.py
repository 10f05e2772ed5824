"""Jobs over the saved graph: degrees, lists, ranking and graph reports.

Each job takes a session and the folder holding the tables
(``link_edges``, ``url_dictionary``, ``rank_checkpoint``,
``hits_checkpoint``) and returns its result as a DataFrame.  Jobs that must
keep state per iteration write it under a fresh run folder (see
:func:`linkrank.context.new_run_dir`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.context import cut_lineage, new_run_dir
from linkrank.functions.urls import url_host_text
from linkrank.operators import graph as G
from linkrank.operators import ranking as R
from linkrank.operators import structure as S
from linkrank.operators.communities import communities
from linkrank.sources.tables import read_table

DEFAULT_SITE = "dailyorbit.test"
ITERATIONS = 10
DAMPING = 0.85


def _edges(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "link_edges")


def latest_rows(df: DataFrame, key: str, version: str) -> DataFrame:
    """Each ``key``'s row with the greatest ``version`` (equal rows are copies)."""
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


# --------------------------------------------------------------------------- structure


def graph_vertices(spark: SparkSession, tables: str) -> DataFrame:
    """Every vertex of the saved graph once."""
    return G.graph_vertices(_edges(spark, tables))


def out_degrees(spark: SparkSession, tables: str) -> DataFrame:
    """Out-degree of every vertex, flagging dangling vertices."""
    return G.out_degrees(_edges(spark, tables))


def in_degrees(spark: SparkSession, tables: str) -> DataFrame:
    """In-degree of every vertex, 0 included."""
    return G.in_degrees(_edges(spark, tables))


def adjacency_lists(spark: SparkSession, tables: str) -> DataFrame:
    """Forward neighbour list of every vertex."""
    return G.adjacency_lists(_edges(spark, tables))


def reverse_graph(spark: SparkSession, tables: str) -> DataFrame:
    """In-neighbour list of every vertex."""
    return G.reverse_graph(_edges(spark, tables))


def degree_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """How many vertices have each in-degree and each out-degree."""
    degrees = G.vertex_degrees(_edges(spark, tables))
    kinds = degrees.select(
        F.explode(
            F.array(
                F.struct(F.lit("in").alias("kind"), F.col("in_degree").alias("degree")),
                F.struct(F.lit("out").alias("kind"), F.col("out_degree").alias("degree")),
            )
        ).alias("_k")
    ).select("_k.kind", "_k.degree")
    return kinds.groupBy("kind", "degree").agg(F.count(F.lit(1)).alias("vertices"))


def reciprocal_links(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of distinct vertices linked both ways, smaller id first.

    Each edge is keyed by its unordered pair and tagged with its direction;
    one grouping (with partial aggregation) finds pairs seen both ways, so
    no self-join of the edge table is needed.
    """
    edges = G.edges_only(_edges(spark, tables)).filter(F.col("src") != F.col("dst"))
    pairs = edges.select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"), (F.col("src") < F.col("dst")).alias("_fwd")
    )
    both = pairs.groupBy("a", "b").agg(F.max("_fwd").alias("_any_fwd"), F.min("_fwd").alias("_all_fwd"))
    return both.filter(F.col("_any_fwd") & ~F.col("_all_fwd")).select("a", "b")


def self_loop_report(spark: SparkSession, tables: str) -> DataFrame:
    """Vertices with edges to themselves and how many such edge rows."""
    edges = G.edges_only(_edges(spark, tables))
    return edges.filter(F.col("src") == F.col("dst")).groupBy(F.col("src").alias("id")).agg(
        F.count(F.lit(1)).alias("copies")
    )


def graph_summary(spark: SparkSession, tables: str) -> DataFrame:
    """One-row profile: vertices, edges, distinct edges, dangling, isolated,
    self-loops and largest degrees."""
    link_edges = _edges(spark, tables)
    degrees = G.vertex_degrees(link_edges).agg(
        F.count(F.lit(1)).alias("vertices"),
        F.coalesce(F.sum("out_degree"), F.lit(0)).cast("long").alias("edges"),
        F.count(F.when(F.col("out_degree") == 0, 1)).alias("dangling"),
        F.count(F.when((F.col("out_degree") == 0) & (F.col("in_degree") == 0), 1)).alias("isolated"),
        F.coalesce(F.max("in_degree"), F.lit(0)).cast("long").alias("max_in_degree"),
        F.coalesce(F.max("out_degree"), F.lit(0)).cast("long").alias("max_out_degree"),
    )
    edges = G.edges_only(link_edges)
    distinct_edges = edges.distinct().agg(F.count(F.lit(1))).scalar()
    loops = edges.agg(F.count(F.when(F.col("src") == F.col("dst"), 1))).scalar()
    return degrees.select(
        "vertices",
        "edges",
        distinct_edges.alias("distinct_edges"),
        "dangling",
        "isolated",
        loops.alias("self_loops"),
        "max_in_degree",
        "max_out_degree",
    )


def bow_tie_structure(spark: SparkSession, tables: str) -> DataFrame:
    """Each vertex's strongly connected component and its place beside the largest one."""
    return S.bow_tie(_edges(spark, tables))


def harmonic_centrality(spark: SparkSession, tables: str) -> DataFrame:
    """How close each vertex lies to all that can reach it."""
    return S.harmonic_centrality(_edges(spark, tables))


def link_clustering(spark: SparkSession, tables: str) -> DataFrame:
    """How many of each vertex's neighbours link to each other, as in link farms."""
    return S.link_clustering(_edges(spark, tables))


def related_pages(spark: SparkSession, tables: str, min_shared: int = 2, min_similarity: float = 0.2) -> DataFrame:
    """Pairs of pages that largely the same pages link to, with their URLs."""
    pairs = S.related_pages(_edges(spark, tables), min_shared, min_similarity)
    for side in "ab":
        urls = read_table(spark, tables, "url_dictionary").select(F.col("id").alias(f"id_{side}"), F.col("url").alias(f"url_{side}"))
        pairs = pairs.join(urls, f"id_{side}", "left")
    return pairs.select("id_a", "id_b", "url_a", "url_b", "shared", "similarity")


# --------------------------------------------------------------------------- hosts


def _host_edges(spark: SparkSession, tables: str) -> DataFrame:
    """``(src_host, dst_host, edges)`` for edges whose ends both have a host.

    Edges are first reduced to ``(src, dst_host, n)`` so the second join
    moves per-page counts rather than edges.  The join on ``dst`` meets the
    heavily linked home pages; adaptive execution splits those partitions.
    """
    link_edges = _edges(spark, tables)
    hosts = read_table(spark, tables, "url_dictionary").select("id", url_host_text(F.col("url")).alias("host"))
    hosts = hosts.filter(F.col("host").isNotNull())
    edges = G.edges_only(link_edges)
    by_dst = edges.join(hosts.select(F.col("id").alias("dst"), F.col("host").alias("dst_host")), "dst")
    per_src = by_dst.groupBy("src", "dst_host").agg(F.count(F.lit(1)).alias("n"))
    by_src = per_src.join(hosts.select(F.col("id").alias("src"), F.col("host").alias("src_host")), "src")
    return by_src.groupBy("src_host", "dst_host").agg(F.sum("n").alias("edges"))


def host_link_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Edge counts between every pair of hosts, same-host pairs included."""
    return _host_edges(spark, tables)


def host_link_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per host: its pages, internal links, and links out to and in from other hosts."""
    pages = (
        G.vertex_hosts(_edges(spark, tables), read_table(spark, tables, "url_dictionary"))
        .filter(F.col("host").isNotNull())
        .select("host", F.lit(1).alias("pages"), *(F.lit(0).alias(c) for c in ("internal", "external_out", "external_in")))
    )
    # Every pair of hosts counts for both, so one grouping gives all counts.
    none, own = F.lit(0), F.col("src_host") == F.col("dst_host")
    ends = F.array(
        F.struct(F.col("src_host").alias("host"), F.when(own, F.col("edges")).otherwise(none).alias("internal"),
                 F.when(own, none).otherwise(F.col("edges")).alias("external_out"), none.cast("long").alias("external_in")),
        F.struct(F.col("dst_host").alias("host"), none.cast("long").alias("internal"), none.cast("long").alias("external_out"),
                 F.when(own, none).otherwise(F.col("edges")).alias("external_in")),
    )
    links = _host_edges(spark, tables).select(F.explode(ends).alias("e")).select("e.host", F.lit(0).alias("pages"), "e.internal", "e.external_out", "e.external_in")
    counts = [F.sum(c).cast("long").alias(c) for c in ("pages", "internal", "external_out", "external_in")]
    return pages.unionByName(links).groupBy("host").agg(*counts)


def top_linked_hosts(spark: SparkSession, tables: str, k: int = 30) -> DataFrame:
    """The ``k`` hosts receiving the most links from other hosts."""
    summary = host_link_summary(spark, tables).select("host", "external_in")
    return R.top_pages(summary, "external_in", k, ("host",)).select("position", "host", "external_in")


def host_communities(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of hosts that link to each other more than chance would have it, each
    called after its smallest host.  Hosts without links to others stay alone."""
    hosts = G.vertex_hosts(_edges(spark, tables), read_table(spark, tables, "url_dictionary")).select("host").dropna().distinct()
    links = _host_edges(spark, tables).where("src_host != dst_host")
    found = communities(links.select(F.col("src_host").alias("a"), F.col("dst_host").alias("b"), F.col("edges").alias("weight")))
    return hosts.join(found.withColumnRenamed("name", "host"), "host", "left").select("host", F.coalesce("community", "host").alias("community"))


def filter_site(spark: SparkSession, tables: str, site: str = DEFAULT_SITE) -> DataFrame:
    """Dictionary rows whose host contains ``site``."""
    return G.filter_site(read_table(spark, tables, "url_dictionary"), site).select("id", "url")


def build_url_index(spark: SparkSession, tables: str) -> DataFrame:
    """The dictionary's distinct URLs renumbered densely in URL order."""
    return G.build_url_index(read_table(spark, tables, "url_dictionary"))


# --------------------------------------------------------------------------- approximate


def approx_top_linked_urls(spark: SparkSession, tables: str, share: float = 0.001) -> DataFrame:
    """Vertices receiving at least ``share`` of all edges, with their in-degree.

    The counts come from one partially aggregated grouping, so they are
    exact; the edge total is a single scalar.
    """
    edges = G.edges_only(_edges(spark, tables))
    total = edges.count()
    counts = edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).cast("double").alias("in_degree_est"))
    return counts.filter(F.col("in_degree_est") >= F.lit(share * total))


def approx_in_degree_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate in-degree quantiles (0.5, 0.9, 0.99, 0.999) over all vertices.

    ``percentile_approx`` keeps a mergeable sketch per partition; with an
    accuracy of 10000 the rank error is at most 0.0001 of the vertex count.
    """
    qs = [0.5, 0.9, 0.99, 0.999]
    degrees = G.in_degrees(_edges(spark, tables))
    values = degrees.agg(F.percentile_approx("in_degree", qs, 10000).alias("_v"))
    return values.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("in_degree"))).alias("_z")
    ).select(F.col("_z.q").cast("double").alias("q"), F.col("_z.in_degree").cast("long").alias("in_degree"))


# --------------------------------------------------------------------------- HITS


def _round_store(spark: SparkSession, run_dir: str):
    """Write each HITS round's scores as ``round_<k>`` (``id, authority, hub``
    as decimal text; NULL where a vertex got no sum) and continue from the written table."""

    def store(k: int, state: DataFrame) -> DataFrame:
        path = f"{run_dir}/round_{k}"
        state.write.parquet(path)
        return spark.read.parquet(path)

    return store


def hits_job(spark: SparkSession, tables: str) -> DataFrame:
    """Ten unnormalised HITS rounds over the saved graph, snapshots per round."""
    run_dir = new_run_dir(spark, "hits")
    return R.hits(_edges(spark, tables), ITERATIONS, store=_round_store(spark, run_dir))


def hits_max_normalized(spark: SparkSession, tables: str) -> DataFrame:
    """HITS with each round's scores divided by that round's maximum."""
    return R.hits(_edges(spark, tables), ITERATIONS, normalize="max")


def _saved_hits(spark: SparkSession, tables: str) -> DataFrame:
    return latest_rows(read_table(spark, tables, "hits_checkpoint"), "id", "round")


def _digits_for_step(spark: SparkSession, tables: str, col: str) -> R.Digits:
    largest = read_table(spark, tables, "hits_checkpoint").agg(F.max(F.col(col).cast("double"))).first()[0]
    return R.Digits.for_sums(largest or 0.0, G.edges_only(_edges(spark, tables)).count())


def authority_step(spark: SparkSession, tables: str) -> DataFrame:
    """One authority update from the checkpoint's latest hub scores."""
    edges = G.edges_only(_edges(spark, tables))
    scores = R.authority_step(_saved_hits(spark, tables), edges, _digits_for_step(spark, tables, "hub"))
    return scores.select("id", F.col("authority").cast("double").alias("authority"))


def hub_step(spark: SparkSession, tables: str) -> DataFrame:
    """One hub update from the checkpoint's latest authority scores."""
    edges = _edges(spark, tables)
    hot = cut_lineage(R.hot_targets(G.in_degrees(edges)))
    digits = _digits_for_step(spark, tables, "authority")
    scores = R.hub_step(_saved_hits(spark, tables), R.salted_edges_by_dst(edges, hot), hot, digits)
    return scores.select("id", F.col("hub").cast("double").alias("hub"))


def hits_restart(spark: SparkSession, tables: str) -> DataFrame:
    """Finish a stopped HITS run: ``10 - R`` more rounds from the checkpoint."""
    checkpoint = read_table(spark, tables, "hits_checkpoint")
    last = checkpoint.agg(F.max("round")).collect()[0][0]
    if last is None:
        raise ValueError("the HITS checkpoint has no rows")
    saved = latest_rows(checkpoint, "id", "round")
    run_dir = new_run_dir(spark, "hits_restart")
    return R.hits(
        _edges(spark, tables),
        max(ITERATIONS - int(last), 0),
        initial=saved,
        store=_round_store(spark, run_dir),
        first_round=int(last) + 1,
    )


def _top_by(spark: SparkSession, tables: str, col: str, k: int = 30) -> DataFrame:
    scores = R.hits(_edges(spark, tables), ITERATIONS)
    labelled = R.label_scores(scores.select("id", col), read_table(spark, tables, "url_dictionary"))
    return R.top_pages(labelled, col, k, ("url", "id")).select("position", "id", "url", col)


def top_authority_urls(spark: SparkSession, tables: str) -> DataFrame:
    """The 30 URLs with the highest HITS authority."""
    return _top_by(spark, tables, "authority")


def top_hub_urls(spark: SparkSession, tables: str) -> DataFrame:
    """The 30 URLs with the highest HITS hub score."""
    return _top_by(spark, tables, "hub")


def hits_site_subgraph(spark: SparkSession, tables: str, site: str = DEFAULT_SITE) -> DataFrame:
    """HITS on the subgraph of one site's vertices and the edges between them."""
    link_edges = _edges(spark, tables)
    on_site = G.filter_site(read_table(spark, tables, "url_dictionary"), site).select("id", "url")
    ids = on_site.select("id")
    vertices = G.graph_vertices(link_edges).join(ids, "id", "left_semi")
    edges = (
        G.edges_only(link_edges)
        .join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
        .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
    )
    scores = R.hits(G.edge_table(vertices, edges), ITERATIONS)
    return scores.join(on_site, "id").select("id", "url", "authority", "hub")


# --------------------------------------------------------------------------- link rank


def link_rank_job(spark: SparkSession, tables: str) -> DataFrame:
    """Ten link rank iterations (damping 0.85) over the saved graph."""
    return R.link_rank(_edges(spark, tables), ITERATIONS, DAMPING)


def link_rank_dropping_isolated(spark: SparkSession, tables: str) -> DataFrame:
    """Ten link rank iterations where vertices with no edge in or out leave
    after the first one, for comparing with rank files that lack them."""
    return R.link_rank(_edges(spark, tables), ITERATIONS, DAMPING, drop_isolated=True)


def _saved_ranks(spark: SparkSession, tables: str) -> DataFrame:
    return latest_rows(read_table(spark, tables, "rank_checkpoint"), "id", "iteration")


def link_rank_restart(spark: SparkSession, tables: str) -> DataFrame:
    """Finish a stopped ranking run: ``10 - T`` more iterations from the
    checkpoint, where ``T`` is the last iteration that it holds."""
    last = read_table(spark, tables, "rank_checkpoint").agg(F.max("iteration")).collect()[0][0]
    if last is None:
        raise ValueError("the rank checkpoint has no rows")
    run_dir = new_run_dir(spark, "link_rank_restart")
    return R.link_rank(
        _edges(spark, tables), max(ITERATIONS - int(last), 0), DAMPING,
        initial=_saved_ranks(spark, tables), first_iteration=int(last) + 1, store=_round_store(spark, run_dir),
    )


def link_rank_step(spark: SparkSession, tables: str) -> DataFrame:
    """One link rank update from the latest saved ranks."""
    return R.link_rank(_edges(spark, tables), 1, DAMPING, initial=_saved_ranks(spark, tables))


def top_ranked_urls(spark: SparkSession, tables: str, k: int = 30) -> DataFrame:
    """The ``k`` URLs with the highest link rank.  Ranks that agree to six
    decimals of the mean rank are ties, so summation order decides nothing."""
    ranks = R.link_rank(_edges(spark, tables), ITERATIONS, DAMPING)
    labelled = R.label_scores(ranks, read_table(spark, tables, "url_dictionary"))
    order = labelled.withColumn("order", F.round(F.col("rank") * F.lit(ranks.count()), 6))
    return R.top_pages(order, "order", k, ("url", "id")).select("position", "id", "url", "rank")


def link_rank_convergence(spark: SparkSession, tables: str) -> DataFrame:
    """How far the ranks move in each iteration, and the rank that vertices
    without out-edges held before it."""
    before: DataFrame | None = None
    moves: list[DataFrame] = []

    def store(k: int, state: DataFrame) -> DataFrame:
        nonlocal before
        after = cut_lineage(state)
        old = before.select("id", F.col("rank").alias("old")) if before is not None else after.select("id", (1 / F.lit(after.count())).alias("old"))
        moves.append(after.join(old, "id").agg(
            F.lit(k).alias("iteration"),
            F.round(F.sum(F.abs(F.col("rank") - F.col("old"))), 9).alias("total_change"),
            F.coalesce(F.sum(F.when(F.col("out_degree") == 0, F.col("old"))), F.lit(0.0)).alias("dangling_mass"),
        ))
        before = after
        return after

    R.link_rank(_edges(spark, tables), ITERATIONS, DAMPING, store=store)
    if not moves:
        return spark.createDataFrame([], "iteration int, total_change double, dangling_mass double")
    return reduce(DataFrame.unionByName, moves)


def host_link_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Link ranks of hosts, where all links from one host to another are one."""
    link_edges = _edges(spark, tables)
    named = read_table(spark, tables, "url_dictionary").select("id", url_host_text(F.col("url")).alias("host")).where("host is not null")
    hosts = cut_lineage(G.graph_vertices(link_edges).join(named, "id"))
    pairs = (
        G.edges_only(link_edges)
        .join(hosts.select(F.col("id").alias("src"), F.col("host").alias("from_host")), "src")
        .select("dst", "from_host").distinct()
        .join(hosts.select(F.col("id").alias("dst"), F.col("host").alias("to_host")), "dst")
        .where("from_host != to_host").select(F.col("from_host").alias("src"), F.col("to_host").alias("dst")).distinct()
    )
    alone = hosts.select(F.col("host").alias("src"), F.lit(None).cast("string").alias("dst")).distinct()
    return R.link_rank(cut_lineage(pairs.union(alone)), ITERATIONS, DAMPING).withColumnRenamed("id", "host")


def click_depth(spark: SparkSession, tables: str, start: str = f"http://{DEFAULT_SITE}") -> DataFrame:
    """Fewest links from the page ``start`` to every vertex; null if no path leads there."""
    home = read_table(spark, tables, "url_dictionary").where(F.col("url") == start).select("id")
    return S.link_distances(_edges(spark, tables), home)


def dangling_mass(spark: SparkSession, tables: str) -> DataFrame:
    """Checkpoint rank held by vertices without out-edges (1/N where missing)."""
    link_edges = _edges(spark, tables)
    degrees = G.vertex_degrees(link_edges)
    n = degrees.count()
    ranks = _saved_ranks(spark, tables).select("id", "rank")
    dangling = degrees.filter(F.col("out_degree") == 0).select("id").join(ranks, "id", "left")
    return dangling.agg(
        F.coalesce(F.sum(F.coalesce(F.col("rank"), F.lit(1.0 / n) if n else F.lit(0.0))), F.lit(0.0)).alias("mass"),
        F.count(F.lit(1)).alias("dangling_vertices"),
    )


def rank_change_report(spark: SparkSession, tables: str) -> DataFrame:
    """Each vertex's checkpoint rank against its rank after a full run."""
    new = R.link_rank(_edges(spark, tables), ITERATIONS, DAMPING).withColumnRenamed("rank", "new_rank")
    old = _saved_ranks(spark, tables).filter(F.col("rank").isNotNull()).select("id", F.col("rank").alias("old_rank"))
    return new.join(old, "id").select(
        "id", "old_rank", "new_rank", (F.col("new_rank") / F.col("old_rank")).alias("ratio")
    )


def checkpoint_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Issues of the rank checkpoint against the graph, one row per (id, issue)."""
    checkpoint = read_table(spark, tables, "rank_checkpoint")
    last = checkpoint.agg(F.max("iteration")).collect()[0][0]
    if last is None:
        raise ValueError("the rank checkpoint has no rows; nothing to restart from")
    vertices = G.graph_vertices(_edges(spark, tables))
    latest = latest_rows(checkpoint, "id", "iteration").select("id", "rank", "iteration")
    joined = vertices.withColumn("_v", F.lit(True)).join(latest, "id", "full")
    issues = joined.select(
        "id",
        F.array(
            F.when(F.col("_v").isNull(), F.lit("not_in_graph")),
            F.when(F.col("_v") & F.col("iteration").isNull(), F.lit("missing")),
            F.when(F.col("_v") & F.col("iteration").isNotNull() & F.col("rank").isNull(), F.lit("null_rank")),
            F.when(F.col("_v") & (F.col("iteration") < F.lit(int(last))), F.lit("stale")),
        ).alias("_issues"),
    )
    return issues.select("id", F.explode(F.filter("_issues", lambda x: x.isNotNull())).alias("issue"))


def write_score_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """link rank state after each of the ten iterations, one folder per iteration.

    Each snapshot is the iteration's lineage cut as well as its output; the
    neighbour lists are built once and joined to every snapshot.
    ``current_table(spark, "link_rank_snapshots", "iteration=3")`` reads the
    newest snapshot of an iteration.  A graph without vertices has none.
    """
    link_edges = _edges(spark, tables)
    lists = cut_lineage(G.adjacency_lists(link_edges))
    run_dir = new_run_dir(spark, "link_rank_snapshots")
    snapshots = [spark.createDataFrame([], "iteration int, id long, rank double, neighbors array<long>")]

    def store(k: int, state: DataFrame) -> DataFrame:
        path = f"{run_dir}/iteration={k}"
        state.join(lists, "id", "left").select("id", "rank", "neighbors", "out_degree", "in_degree").write.parquet(path)
        written = spark.read.parquet(path)
        snapshots.append(written.select(F.lit(k).alias("iteration"), "id", "rank", "neighbors"))
        return written.select("id", "out_degree", "in_degree", "rank")

    R.link_rank(link_edges, ITERATIONS, DAMPING, store=store)
    return reduce(DataFrame.unionByName, snapshots)


def label_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The checkpoint's latest rank of each id with its dictionary URL."""
    ranks = _saved_ranks(spark, tables).select("id", "rank")
    return R.label_scores(ranks, read_table(spark, tables, "url_dictionary")).select("id", "url", "rank")
