"""Extracting the main text of web pages by wrapper induction.

Pages of one host share a template.  Their trees are aligned with the most frequent
tree of the host by simple tree matching.  A slot that holds the same text under most
of the host's page titles is template, and slots that vary are content.  What is left
of a page, less the parts that its markup sets beside the article, is its main text.

Counting runs in Spark over all pages: no task and no group holds the pages of a host.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from linkrank.context import bound_batches, cut_lineage
from linkrank.llm.markup import joined, match_trees, read_page, text_hash

#: A text is template if it stands in its slot under more than half of the titles of a
#: host, and under so many at least.
FEWEST_TITLES = 3

#: Pages of one host that meet its template in one task.
PAGES_TOGETHER = 50_000

_READ = StructType().add("shape", StringType()).add("title", LongType()).add("texts", ArrayType(LongType()))


@F.arrow_udf(_READ)
def _slots(html: pa.Array) -> pa.Array:
    """The tree of each page, and hashes of its title and of the text of each slot."""
    shapes, titles, texts = [], [], []
    for value in html:
        page = read_page(value.as_py())
        shapes.append(page.shape)
        texts.append([text_hash(text) for text in page.slot_texts()])
        titles.append(text_hash(page.title or " ".join(map(str, texts[-1]))))
    return pa.StructArray.from_arrays(
        [pa.array(shapes, pa.string()), pa.array(titles, pa.int64()), pa.array(texts, pa.list_(pa.int64()))], ["shape", "title", "texts"]
    )


@F.arrow_udf(ArrayType(LongType()))
def _aligned(shape: pa.Array, texts: pa.Array, host_shape: pa.Array) -> pa.Array:
    """The texts of a page's slots in the order of the host's slots; 0 where it has none."""
    out = []
    for own, values, other in zip(shape.to_pylist(), texts.to_pylist(), host_shape.to_pylist()):
        line = [0] * (other.count("\n") + 2)
        for slot, partner in enumerate(match_trees(own, other)):
            if partner >= 0:
                line[partner] = values[slot]
        out.append(line)
    return pa.array(out, pa.list_(pa.int64()))


def _main_text(html: str | None, host_shape: str | None, template: list[dict] | None) -> str:
    page = read_page(html or "")
    constant = set()
    if host_shape is not None and template:
        fixed = {entry["slot"]: entry["text"] for entry in template}
        texts = page.slot_texts()
        for slot, partner in enumerate(match_trees(page.shape, host_shape)):
            if partner in fixed and text_hash(texts[slot]) == fixed[partner]:
                constant.add(slot)
    return joined(text if inside and slot not in constant else " " if text != text.strip() else "" for slot, text, inside in page.pieces)


@F.arrow_udf(StringType())
def _extracted(html: pa.Array, host_shape: pa.Array, template: pa.Array) -> pa.Array:
    return pa.array([_main_text(*(v.as_py() for v in row)) for row in zip(html, host_shape, template)], pa.string())


def page_host(url: str | Column) -> Column:
    """Host of a URL in lower case; null where there is none."""
    url = F.col(url) if isinstance(url, str) else url
    return F.nullif(F.lower(F.regexp_extract(url, r"^[^:/?#]+://([^/?#:]+)", 1)), F.lit(""))


def _with_host_rows(pages: DataFrame, hosts: DataFrame) -> DataFrame:
    """Join ``pages`` with the row of their host.  Pages of a large host are spread
    over several copies of its row."""
    # There are fewer such hosts than pages / PAGES_TOGETHER.
    large = hosts.where(F.col("pages") > PAGES_TOGETHER).select("host", F.ceil(F.col("pages") / PAGES_TOGETHER).cast("int").alias("parts"))
    part = F.coalesce(F.pmod(F.xxhash64("url"), F.col("parts")), F.lit(0)).cast("int")
    copies = F.sequence(F.lit(0), F.greatest(F.ceil(F.col("pages") / PAGES_TOGETHER).cast("int"), F.lit(1)) - 1)
    dealt = pages.join(F.broadcast(large), "host", "left").withColumn("part", part).drop("parts")
    return dealt.join(hosts.withColumn("part", F.explode(copies)), ["host", "part"], "left")


def host_templates(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """The template of each host: ``host``, ``pages``, the tree ``shape`` that most of
    its pages have, and ``template``, the slots of that tree whose text stays the same
    with a hash of that text.  Hosts of fewer than ``FEWEST_TITLES`` pages have none.
    """
    bound_batches(pages.sparkSession)
    read = cut_lineage(
        pages.where(F.col(html).isNotNull()).select(page_host(url).alias("host"), F.col(url).alias("url"), _slots(html).alias("page"))
        .where("host is not null").select("host", "url", "page.*")
    )
    shapes = read.groupBy("host", "shape").agg(F.count("*").alias("n"))
    hosts = cut_lineage(
        shapes.groupBy("host").agg(F.sum("n").alias("pages"), F.max_by("shape", F.struct("n", "shape")).alias("host_shape"))
        .where(F.col("pages") >= FEWEST_TITLES)
    )
    texts = (
        _with_host_rows(read, hosts).where("host_shape is not null")
        .select("host", "title", F.posexplode(_aligned("shape", "texts", "host_shape")).alias("slot", "text"))
        # The root has no text: it stands for the page, and so counts the titles.
        .where("text != 0 or slot = 0").withColumn("text", F.when(F.col("slot") == 0, 0).otherwise(F.col("text"))).distinct()
        .groupBy("host", "slot", "text").agg(F.count("*").alias("n")).where(F.col("n") >= FEWEST_TITLES)
        .groupBy("host", "slot").agg(F.max(F.struct("n", "text")).alias("most"))
    )
    entry = F.struct("slot", F.col("most.text").alias("text"), F.col("most.n").alias("n"))
    slots = texts.groupBy("host").agg(F.collect_list(entry).alias("slots"), F.max(F.when(F.col("slot") == 0, F.col("most.n"))).alias("titles"))
    fixed = F.filter("slots", lambda s: (s["slot"] > 0) & (2 * s["n"] > F.col("titles")))
    template = F.transform(fixed, lambda s: F.struct(s["slot"].alias("slot"), s["text"].alias("text")))
    return hosts.join(slots.select("host", template.alias("template")), "host").select("host", "pages", F.col("host_shape").alias("shape"), "template")


def main_text(pages: DataFrame, html: str = "html", url: str = "url", into: str = "text") -> DataFrame:
    """Add column ``into`` with the main text of each page.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader
    comments are left out, and so is text that most pages of the host have in the same
    place.  Where a page marks an element as article or main, only text in it counts.
    Character references are decoded, white space becomes one space, and blocks follow
    each other in page order with a space between them.

    A null or empty page has an empty text.  Pages whose URL is null or has no host, and
    those of hosts with too few pages to compare, are read by their own markup alone.
    Copies of a page count once for the template, as they share a title.
    """
    hosts = cut_lineage(host_templates(pages, html, url)).withColumnRenamed("shape", "host_shape")
    rows = pages.select(F.struct("*").alias("row"), page_host(url).alias("host"), F.col(url).alias("url"), F.col(html).alias("html"))
    found = _with_host_rows(rows, hosts).select("row", _extracted("html", "host_shape", "template").alias("found"))
    return found.select(*(F.col(f"row.`{c}`") for c in pages.columns if c != into), F.col("found").alias(into))
