"""Jobs over the raw crawl: decoding, link extraction, URL dictionary and the
site graph, plus the crawl-quality reports built on the same chain.

Each job takes a session and the folder holding ``crawl_dump`` and
``doc_urls`` (and ``url_dictionary`` where noted) and returns a DataFrame.
Whole jobs write their tables under a fresh run folder and return what they
wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.context import RunFolder, cut_lineage, input_versions, new_run_dir, resumed_run_dir
from linkrank.functions.codec import decode_payload
from linkrank.functions.links import captured_href_sql, is_mail_link_sql, link_matches_sql, link_texts_sql, plain_text_sql
from linkrank.functions.urls import href_reason, let_sql, page_url_reason, resolve_href_sql, url_host_text
from linkrank.operators import crawl as C
from linkrank.operators import graph as G
from linkrank.operators import ranking as R
from linkrank.sources.tables import read_table

DEFAULT_SITE = "dailyorbit.test"
ITERATIONS = 10
DAMPING = 0.85


def _crawl(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "crawl_dump")


def _doc_urls(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "doc_urls")


def _chain(spark: SparkSession, tables: str) -> C.LinkExtraction:
    return C.extract_links(_crawl(spark, tables), _doc_urls(spark, tables))


# --------------------------------------------------------------------------- steps


def decode_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct fetch decoded to HTML, flagging incomplete payloads."""
    return C.decode_pages(_crawl(spark, tables))


def extract_hrefs(spark: SparkSession, tables: str) -> DataFrame:
    """Every link match in each document's latest fetch."""
    latest = C.decode(C.latest_fetches(_crawl(spark, tables)))
    return C.extract_hrefs(latest.select("doc_id", "html")).select("doc_id", "match_no", "anchor", "href")


def drop_mail_links(spark: SparkSession, tables: str) -> DataFrame:
    """Link matches of latest fetches without ``mailto:`` in the match."""
    latest = C.decode(C.latest_fetches(_crawl(spark, tables)))
    matches = C.extract_hrefs(latest.select("doc_id", "html"))
    return C.drop_mail_links(matches).select("doc_id", "match_no", "anchor", "href")


def canonicalize_page_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Every logged page URL with its canonical form (NULL when rejected)."""
    return C.canonicalize_page_urls(_doc_urls(spark, tables))


def attach_page_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Each crawled document's canonical page URL; the rest go to a rejects table."""
    latest = C.latest_fetches(_crawl(spark, tables))
    attached, rejects = C.attach_page_urls(latest, _doc_urls(spark, tables))
    run_dir = new_run_dir(spark, "attach_page_urls")
    rejects.select("doc_id", "fetched_at").write.parquet(f"{run_dir}/rejects")
    return attached.select("doc_id", "url", "fetched_at")


def resolve_links(spark: SparkSession, tables: str) -> DataFrame:
    """Kept link matches with their absolute canonical target (NULL when rejected)."""
    return _chain(spark, tables).resolved.select("doc_id", "match_no", "src_url", "href", "dst_url")


def distinct_links(spark: SparkSession, tables: str) -> DataFrame:
    """One link per document and canonical target."""
    return _chain(spark, tables).links


def url_vocabulary(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct canonical URL the crawl knows, off-site targets included."""
    chain = _chain(spark, tables)
    return C.url_vocabulary(chain.pages, chain.links)


# --------------------------------------------------------------------------- whole jobs


def _extract(spark: SparkSession, tables: str, run: RunFolder) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Run link extraction once into ``run``: quarantine documents without a
    page URL, persist pages and links (so pages are decoded once), and write
    the dictionary.  Complete tables of a stopped run are reused.  Returns
    ``(pages, links, dictionary)``."""
    chain = _chain(spark, tables)
    run.write("quarantine", chain.rejects.select("doc_id", "fetched_at"))
    links = run.write("links", chain.links)
    pages = run.write("pages", chain.pages)
    dictionary = run.read("url_dictionary")
    if dictionary is None:
        dictionary = run.write("url_dictionary", G.build_url_index(C.url_vocabulary(pages, links)))
    return pages, links, dictionary


def extract_url_dictionary(spark: SparkSession, tables: str, run_dir: str | None = None) -> DataFrame:
    """Whole link-extraction job: the URL dictionary, ids dense in URL order."""
    run = RunFolder(spark, run_dir or new_run_dir(spark, "extract_url_dictionary"), tables)
    _, _, dictionary = _extract(spark, tables, run)
    return dictionary.select("id", "url")


def site_graph(
    spark: SparkSession, links: DataFrame, pages: DataFrame, dictionary: DataFrame, site: str
) -> DataFrame:
    """Saved-graph layout of one site.

    Vertices are the on-site page URLs and the on-site link targets (also
    those linked only from off-site pages); edges are the links whose page
    and target are both on-site, one per document, so documents sharing a
    page URL give parallel edges.
    """
    on_site = G.filter_site(dictionary, site).select("url", "id")
    page_ids = pages.select("url").join(on_site, "url").select("id")
    target_ids = links.select(F.col("dst_url").alias("url")).join(on_site, "url").select("id")
    edges = G.encode_edges(links, on_site)
    vertices = page_ids.unionByName(target_ids).distinct()
    return G.edge_table(vertices, edges.select("src", "dst"))


def _build_graph(spark: SparkSession, tables: str, site: str, run: RunFolder) -> tuple[DataFrame, DataFrame]:
    """Extract links and write the site graph into ``run``; returns ``(edges, dictionary)``."""
    pages, links, dictionary = _extract(spark, tables, run)
    edges = run.write("edges", site_graph(spark, links, pages, dictionary, site))
    return edges, dictionary


def build_link_graph(
    spark: SparkSession, tables: str, site: str = DEFAULT_SITE, run_dir: str | None = None
) -> DataFrame:
    """Whole graph-building job: forward adjacency lists of one site's graph."""
    run = RunFolder(spark, run_dir or new_run_dir(spark, "build_link_graph"), tables, site)
    edges, _ = _build_graph(spark, tables, site, run)
    return run.write("forward", G.adjacency_lists(edges))


def build_reverse_graph(
    spark: SparkSession, tables: str, site: str = DEFAULT_SITE, run_dir: str | None = None
) -> DataFrame:
    """Whole transpose job: reverse adjacency lists of one site's graph."""
    run = RunFolder(spark, run_dir or new_run_dir(spark, "build_reverse_graph"), tables, site)
    edges, _ = _build_graph(spark, tables, site, run)
    return run.write("reverse", G.reverse_graph(edges))


def site_link_rank(spark: SparkSession, tables: str, site: str = DEFAULT_SITE) -> DataFrame:
    """link rank of one site's graph built from the crawl, with each vertex's URL."""
    edges, dictionary = _build_graph(spark, tables, site, RunFolder(spark, new_run_dir(spark, "site_link_rank")))
    ranks = R.link_rank(edges, ITERATIONS, DAMPING)
    return R.label_scores(ranks, dictionary).select("id", "url", "rank")


def crawl_to_rankings(
    spark: SparkSession, tables: str, site: str = DEFAULT_SITE, k: int = 30, run_dir: str | None = None
) -> DataFrame:
    """Whole run from raw crawl to the top-``k`` URLs by link rank, authority and hub.

    Writes the quarantine, links, dictionary, site graph, forward and reverse
    lists, a snapshot per link rank iteration and HITS round, and the three top
    lists under one run folder.  A run that follows a stopped one over the same
    inputs reuses every complete table and resumes both rankings from their last
    complete snapshot; so does one that gets the stopped run's ``run_dir``.
    """
    inputs = (site, str(k), *input_versions(spark, *(f"{tables.rstrip('/')}/{name}.parquet" for name in ("crawl_dump", "doc_urls"))))
    run = RunFolder(spark, run_dir or resumed_run_dir(spark, "crawl_to_rankings", "top_lists", *inputs), *inputs)
    edges, dictionary = _build_graph(spark, tables, site, run)
    run.write("forward", G.adjacency_lists(edges))
    run.write("reverse", G.reverse_graph(edges))
    n = G.graph_vertices(edges).count()

    done_ranks = [i for i in range(1, ITERATIONS + 1) if run.done(f"rank_{i}")]
    start = max(done_ranks, default=0)
    ranks = run.read(f"rank_{start}") if start else None
    if start < ITERATIONS:
        ranks = R.link_rank(
            edges,
            ITERATIONS - start,
            DAMPING,
            n=n,
            initial=ranks,
            first_iteration=start + 1,
            store=lambda i, state: run.write(f"rank_{i}", state),
        )

    done_rounds = [i for i in range(1, ITERATIONS + 1) if run.done(f"round_{i}")]
    start = max(done_rounds, default=0)
    saved = run.read(f"round_{start}") if start else None
    scores = R.hits(
        edges,
        ITERATIONS - start,
        initial=saved,
        first_round=start + 1,
        store=lambda i, state: run.write(f"round_{i}", state),
    )
    tops = []
    for name, frame, col in (("rank", ranks, "rank"), ("authority", scores, "authority"), ("hub", scores, "hub")):
        labelled = R.label_scores(frame.select("id", F.col(col).alias("score")), dictionary)
        best = R.top_pages(labelled, "score", k, ("url",))
        tops.append(best.select(F.lit(name).alias("list"), "position", "url", "score"))
    return run.write("top_lists", tops[0].unionByName(tops[1]).unionByName(tops[2]))


# --------------------------------------------------------------------------- reports


def refetch_link_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Link targets added or removed between each document's two latest fetches.

    The two latest distinct fetches of a document are gathered into one row
    right after the ``doc_id`` shuffle, both are decoded, and their target
    sets are compared inside the row, so nothing is shuffled after decoding.
    """
    crawl = _crawl(spark, tables)
    newest_first = Window.partitionBy("doc_id").orderBy(F.col("fetched_at").desc())
    ranked = crawl.withColumn("_rank", F.dense_rank().over(newest_first)).filter(F.col("_rank") <= 2)
    fetch = F.struct("fetched_at", "payload")
    pairs = ranked.groupBy("doc_id").agg(
        F.max(F.when(F.col("_rank") == 1, fetch)).alias("_new"), F.max(F.when(F.col("_rank") == 2, fetch)).alias("_old")
    )
    pairs = pairs.filter(F.col("_old").isNotNull())
    attached, _ = C.attach_page_urls(pairs, _doc_urls(spark, tables))
    decoded = attached.select(
        "doc_id",
        F.col("url").alias("src_url"),
        decode_payload(F.col("_new.payload")).html.alias("_new_html"),
        decode_payload(F.col("_old.payload")).html.alias("_old_html"),
    )
    sets = decoded.select(
        "doc_id", C.page_targets("_new_html", "src_url").alias("_n"), C.page_targets("_old_html", "src_url").alias("_o")
    )
    added = sets.select("doc_id", F.explode(F.array_except("_n", "_o")).alias("dst_url"), F.lit("added").alias("change"))
    removed = sets.select("doc_id", F.explode(F.array_except("_o", "_n")).alias("dst_url"), F.lit("removed").alias("change"))
    return added.unionByName(removed)


def recrawl_priority(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each page's links have changed since its last fetch.

    Changes are taken to come at a steady rate that is typical of a host: the changes
    seen between successive fetches of its pages, divided by the time between them.  A
    host without refetched pages has the rate of all hosts together.

    Payloads are decoded where they are read; only checksums of target sets are shuffled.
    """
    attached, _ = C.attach_page_urls(_crawl(spark, tables), _doc_urls(spark, tables))
    decoded = C.decode(attached).where("decode_ok")
    targets = F.sha2(F.array_join(F.array_sort(C.page_targets("html", "url")), "\n"), 256)
    fetches = cut_lineage(decoded.select("doc_id", "url", "fetched_at", targets.alias("targets")).dropDuplicates(["doc_id", "fetched_at"]))
    day = 24 * 3600 * 1e6
    at = F.unix_micros("fetched_at")
    order = Window.partitionBy("doc_id").orderBy("fetched_at")
    spans = fetches.select(
        url_host_text(F.col("url")).alias("host"), ((at - F.lag(at).over(order)) / day).alias("days"),
        (F.col("targets") != F.lag("targets").over(order)).cast("int").alias("changed"),
    ).where("days is not null")
    rates = cut_lineage(spans.groupBy("host").agg(F.sum("changed").alias("changes"), F.sum("days").alias("days")))
    typical = rates.agg(F.sum("changes") / F.sum("days")).scalar()
    latest = fetches.groupBy("doc_id", "url").agg(F.max("fetched_at").alias("fetched_at")).withColumn("host", url_host_text(F.col("url")))
    newest = fetches.agg(F.max(at)).scalar()
    pages = latest.join(rates, "host", "left").select(
        "doc_id", "url", F.coalesce(F.col("changes") / F.col("days"), typical).alias("change_rate"), ((newest - at) / day).alias("age_days")
    )
    return pages.withColumn("stale_probability", 1 - F.exp(-F.col("change_rate") * F.col("age_days")))


def anchor_text_index(spark: SparkSession, tables: str) -> DataFrame:
    """The texts that pages link to each URL with, and how many documents use them.

    Links are matched, resolved and reduced to distinct ones inside each page's row, so
    only pairs of URL and text are shuffled, as partial counts.
    """
    decoded = _chain(spark, tables).decoded
    pairs = f"zip_with({link_matches_sql('`html`')}, {link_texts_sql('`html`')}, (m, t) -> named_struct('m', m, 't', t))"
    kept = f"filter({pairs}, x -> x.m RLIKE '^<a[ \\t]' AND x.t != '' AND NOT {is_mail_link_sql('x.m')})"
    link = f"named_struct('url', {let_sql('x.m', 'q_m', resolve_href_sql(captured_href_sql('q_m'), '`src_url`'))}, 'text', {plain_text_sql('x.t')})"
    links = f"array_distinct(filter(transform({kept}, x -> {link}), y -> y.url IS NOT NULL AND y.text != ''))"
    return decoded.select(F.explode(F.expr(links)).alias("l")).groupBy("l.url", "l.text").agg(F.count("*").alias("documents"))


def uncrawled_frontier(spark: SparkSession, tables: str) -> DataFrame:
    """Link targets that are not the page URL of any kept document, with the
    number of documents linking to each."""
    chain = _chain(spark, tables)
    crawled = chain.pages.select(F.col("url").alias("dst_url")).distinct()
    # Links are unique per (doc_id, dst_url), so counting rows counts
    # documents.  Counts are partial before the shuffle, and only they are joined.
    targets = chain.links.groupBy("dst_url").agg(F.count(F.lit(1)).alias("linking_docs"))
    return targets.join(crawled, "dst_url", "left_anti").withColumnRenamed("dst_url", "url")


def page_link_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Per crawled page: matches, mail links dropped, hrefs rejected, distinct
    targets and self-links.

    Every count is taken inside the page's row from its array of matches, so
    the report needs no explode and no shuffle after decoding.
    """
    decoded = _chain(spark, tables).decoded
    kept = f"filter(q_m, x -> NOT {is_mail_link_sql('x')})"
    resolved = f"transform({kept}, x -> {resolve_href_sql(captured_href_sql('x'), '`src_url`')})"
    counts = (
        "named_struct("
        "'matches', size(q_m), "
        f"'mail_dropped', size(filter(q_m, x -> {is_mail_link_sql('x')})), "
        "'rejected', size(filter(q_r, u -> u IS NULL)), "
        "'distinct_targets', size(array_distinct(filter(q_r, u -> u IS NOT NULL))), "
        "'self_links', CASE WHEN array_contains(q_r, `src_url`) THEN 1 ELSE 0 END)"
    )
    per_page = let_sql(link_matches_sql("`html`"), "q_m", let_sql(resolved, "q_r", counts))
    names = ("matches", "mail_dropped", "rejected", "distinct_targets", "self_links")
    return decoded.select("doc_id", "decode_ok", F.expr(per_page).alias("_c")).select(
        "doc_id", "decode_ok", *[F.col(f"_c.{c}").cast("int").alias(c) for c in names]
    )


def decode_failure_report(spark: SparkSession, tables: str) -> DataFrame:
    """Fetches whose payload does not decode completely, with the reason;
    the failing rows and their payloads go to a quarantine table."""
    decoded = C.decode(_crawl(spark, tables).withColumn("_payload", F.col("payload")), keep_reason=True)
    # Only the few failures are shuffled to drop copies.
    failed = C.distinct_fetches(decoded.filter(~F.col("decode_ok"))).select(
        "doc_id",
        "fetched_at",
        F.col("decode_reason").alias("reason"),
        F.coalesce(F.length("_payload"), F.lit(0)).cast("int").alias("payload_chars"),
        F.col("_payload").alias("payload"),
    )
    run_dir = new_run_dir(spark, "decode_failures")
    failed.write.parquet(f"{run_dir}/quarantine")
    return spark.read.parquet(f"{run_dir}/quarantine").select("doc_id", "fetched_at", "reason", "payload_chars")


def invalid_url_report(spark: SparkSession, tables: str) -> DataFrame:
    """Page URLs and link hrefs rejected by the URL rules, with the failing rule."""
    doc_urls = _doc_urls(spark, tables)
    page_rows = C.canonicalize_page_urls(doc_urls).filter(F.col("canonical_url").isNull()).select(
        F.lit("page").alias("source"), "doc_id", F.col("url").alias("raw"), page_url_reason("url").alias("reason")
    )
    # Rejected hrefs of each page, de-duplicated inside the page's row.
    pairs = (
        f"transform(filter(q_m, x -> NOT {is_mail_link_sql('x')}), x -> "
        + let_sql(captured_href_sql("x"), "q_h", f"named_struct('h', q_h, 'd', {resolve_href_sql('q_h', '`src_url`')})")
        + ")"
    )
    rejected = let_sql(link_matches_sql("`html`"), "q_m", f"array_distinct(transform(filter({pairs}, p -> p.d IS NULL), p -> p.h))")
    link_rows = (
        _chain(spark, tables)
        .decoded.select("doc_id", "src_url", F.explode(F.expr(rejected)).alias("raw"))
        .select(F.lit("link").alias("source"), "doc_id", "raw", href_reason("raw", "src_url").alias("reason"))
    )
    return page_rows.unionByName(link_rows)


def page_url_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Documents logged with several distinct canonical page URLs."""
    canon = C.canonicalize_page_urls(_doc_urls(spark, tables)).filter(F.col("canonical_url").isNotNull())
    grouped = canon.groupBy("doc_id").agg(F.sort_array(F.collect_set("canonical_url")).alias("urls"))
    return grouped.filter(F.size("urls") >= 2).select("doc_id", "urls", F.element_at("urls", -1).alias("chosen"))


def duplicate_canonical_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Canonical page URLs claimed by several crawled documents."""
    latest = C.latest_fetches(_crawl(spark, tables))
    attached, _ = C.attach_page_urls(latest, _doc_urls(spark, tables))
    grouped = attached.groupBy("url").agg(F.sort_array(F.collect_list("doc_id")).alias("doc_ids"))
    return grouped.filter(F.size("doc_ids") >= 2).select("url", "doc_ids", F.size("doc_ids").cast("long").alias("docs"))


def encode_edges(spark: SparkSession, tables: str) -> DataFrame:
    """The crawl's links encoded with the saved dictionary's ids."""
    return G.encode_edges(_chain(spark, tables).links, read_table(spark, tables, "url_dictionary"))


def approx_distinct_urls(spark: SparkSession, tables: str) -> DataFrame:
    """HyperLogLog estimate of the number of distinct canonical URLs."""
    chain = _chain(spark, tables)
    urls = chain.pages.select("url").unionByName(chain.links.select(F.col("dst_url").alias("url")))
    return urls.agg(F.approx_count_distinct("url", 0.005).cast("double").alias("distinct_urls"))


def approx_distinct_targets_per_host(spark: SparkSession, tables: str) -> DataFrame:
    """HyperLogLog estimate, per page host, of distinct link targets."""
    links = _chain(spark, tables).links.withColumn("host", url_host_text(F.col("src_url")))
    return links.groupBy("host").agg(F.approx_count_distinct("dst_url", 0.01).cast("double").alias("distinct_targets"))
