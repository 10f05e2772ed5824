"""Streaming jobs over the crawl: the fetch table read as a stream.

Every job reads ``crawl_dump`` with Structured Streaming, keeps its progress
in a checkpoint folder under its run folder, and writes through a sink that
survives restarts:

* file sinks (exactly once through the sink's own log) for links, window
  counts and in-link changes;
* ``foreachBatch`` writers whose output is a pure function of the batch and
  the batches before it, so a replayed batch writes the same rows again and
  readers collapse them.

A bounded run uses ``trigger(availableNow=True)``; the same code runs as a
continuous query with a processing-time trigger.  Pass the ``run_dir`` of a
stopped run to resume it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from linkrank.context import new_run_dir, path_exists
from linkrank.operators import crawl as C
from linkrank.operators.graph import dense_index
from linkrank.sources.tables import SCHEMAS, read_table
from linkrank.streaming.state import DELTA_SCHEMA, STATE_SCHEMA, current_fetch_deltas

# How late a fetch may come and still count in its hour.
LATENESS = "73 hours"

# Bytes of files that one micro-batch takes, so that a backlog needs few batches.
BATCH_BYTES = 256 << 30


def crawl_stream(spark: SparkSession, tables: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """``crawl_dump`` as a stream of fetches: its Parquet files in the tables
    folder (a file named ``crawl_dump.parquet`` or files inside such a folder)."""
    return (
        spark.readStream.schema(SCHEMAS["crawl_dump"])
        .option("maxBytesPerTrigger", batch_bytes)
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .parquet(_crawl_location(tables))
    )


def _crawl_location(tables: str) -> str:
    # A pattern that matches the table alone; streams take a single file only so.
    return f"{tables.rstrip('/')}/crawl_dump.{{parquet}}"


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def fetch_targets(decoded: DataFrame) -> Column:
    """Distinct resolved targets of each decoded fetch, as an array."""
    return C.page_targets("html", "src_url")


def _decoded_fetches(spark: SparkSession, tables: str, stream: DataFrame) -> DataFrame:
    """Stream of fetches whose document has a page URL, decoded."""
    urls = C.page_url_per_document(read_table(spark, tables, "doc_urls"))
    attached = stream.join(urls, "doc_id", "inner").withColumnRenamed("url", "src_url")
    return C.decode(attached.withColumn("_payload", F.col("payload")), keep_reason=True)


# --------------------------------------------------------------------------- latest pages


def latest_pages_view(spark: SparkSession, updates_path: str) -> DataFrame:
    """Current table of the latest-page job: each document's latest fetch."""
    updates = spark.read.parquet(updates_path)
    return updates.groupBy("doc_id").agg(
        F.max("fetched_at").alias("fetched_at"), F.max_by("payload", "fetched_at").alias("payload")
    )


def stream_latest_pages(spark: SparkSession, tables: str, run_dir: str | None = None, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Keep the latest fetch of every document as the crawl streams in.

    Each batch is reduced to one row per document and appended; the table is
    the latest row per document over all batches, so late, older rows and
    replayed batches never change it.
    """
    run_dir = run_dir or new_run_dir(spark, "stream_latest_pages")
    updates = f"{run_dir}/updates"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        reduced = batch.groupBy("doc_id").agg(
            F.max("fetched_at").alias("fetched_at"), F.max_by("payload", "fetched_at").alias("payload")
        )
        reduced.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(updates)

    _run(crawl_stream(spark, tables, batch_bytes).writeStream.foreachBatch(upsert), f"{run_dir}/_checkpoint")
    return latest_pages_view(spark, updates).select("doc_id", "fetched_at", "payload")


# --------------------------------------------------------------------------- hourly volume


def _hourly_counts(fetches: DataFrame) -> DataFrame:
    per_doc = fetches.groupBy(F.window("fetched_at", "1 hour").alias("w"), "doc_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_doc.groupBy(F.window(F.window_time("w"), "1 hour").alias("hour")).agg(
        F.sum("n").alias("fetches"), F.count(F.lit(1)).alias("documents")
    )


def stream_hourly_fetch_volume(spark: SparkSession, tables: str, run_dir: str | None = None, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Fetches and documents per UTC hour, each window emitted once it is final.

    Rows up to 73 hours late still count.  At the end of a bounded run the
    windows the watermark has not closed yet are counted from the same rows
    in one batch step.
    """
    run_dir = run_dir or new_run_dir(spark, "stream_hourly_fetch_volume")
    out = f"{run_dir}/windows"
    fetches = crawl_stream(spark, tables, batch_bytes).withWatermark("fetched_at", LATENESS).dropDuplicates(["doc_id", "fetched_at"])
    counts = _hourly_counts(fetches).select(
        F.col("hour.start").alias("window_start"), F.col("hour.end").alias("window_end"), "fetches", "documents"
    )
    _run(counts.writeStream.format("parquet").outputMode("append").option("path", out), f"{run_dir}/_checkpoint")
    emitted = spark.read.schema("window_start timestamp, window_end timestamp, fetches long, documents long").parquet(out)
    cutoff = emitted.agg(F.max("window_end")).collect()[0][0]
    tail = read_table(spark, tables, "crawl_dump").select("doc_id", "fetched_at")
    if cutoff is not None:
        tail = tail.filter(F.col("fetched_at") >= F.lit(cutoff))
    tail_counts = _hourly_counts(tail.dropDuplicates(["doc_id", "fetched_at"])).select(
        F.col("hour.start").alias("window_start"), "fetches", "documents"
    )
    return emitted.select("window_start", "fetches", "documents").unionByName(tail_counts)


# --------------------------------------------------------------------------- links


def stream_link_extraction(spark: SparkSession, tables: str, run_dir: str | None = None, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Links of every fetch as it arrives, however late.

    The stream keeps no state: a fetch that arrives twice is written twice and
    collapsed when the links are read.  Undecodable fetches go to a quarantine
    partition of the same sink.
    """
    run_dir = run_dir or new_run_dir(spark, "stream_link_extraction")
    out = f"{run_dir}/output"
    fetches = crawl_stream(spark, tables, batch_bytes)
    decoded = _decoded_fetches(spark, tables, fetches)
    links = decoded.select(
        F.lit("link").alias("kind"),
        "doc_id",
        "fetched_at",
        "src_url",
        F.explode(fetch_targets(decoded)).alias("dst_url"),
        F.lit(None).cast("string").alias("payload"),
        F.lit(None).cast("string").alias("reason"),
    )
    quarantine = decoded.filter(~F.col("decode_ok")).select(
        F.lit("quarantine").alias("kind"),
        "doc_id",
        "fetched_at",
        "src_url",
        F.lit(None).cast("string").alias("dst_url"),
        F.col("_payload").alias("payload"),
        F.col("decode_reason").alias("reason"),
    )
    sink = links.unionByName(quarantine).writeStream.format("parquet").outputMode("append")
    _run(sink.partitionBy("kind").option("path", out), f"{run_dir}/_checkpoint")
    written = "doc_id long, fetched_at timestamp, src_url string, dst_url string, payload string, reason string, kind string"
    links = spark.read.schema(written).parquet(out).filter(F.col("kind") == "link")
    return links.select("doc_id", "fetched_at", "src_url", "dst_url").distinct()


def stream_url_dictionary(spark: SparkSession, tables: str, run_dir: str | None = None, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Give every URL of the streamed crawl a permanent id when first seen.

    Batch ``b`` numbers its new URLs after the largest id of batches before
    ``b``, in URL order, so a replayed batch assigns the same ids again.
    """
    run_dir = run_dir or new_run_dir(spark, "stream_url_dictionary")
    ids_path = f"{run_dir}/ids"
    fetches = crawl_stream(spark, tables, batch_bytes)
    decoded = _decoded_fetches(spark, tables, fetches)
    targets = decoded.select("src_url", fetch_targets(decoded).alias("targets"))

    def assign(batch: DataFrame, batch_id: int) -> None:
        linked = batch.filter(F.size("targets") > 0).persist()
        urls = linked.select(F.col("src_url").alias("url")).unionByName(linked.select(F.explode("targets").alias("url")))
        # Only a missing folder means that no ids are given yet; a failed read must stop the batch.
        if path_exists(spark, ids_path):
            known = spark.read.parquet(ids_path).filter(F.col("batch_id") < batch_id).select("url", "id")
        else:
            known = spark.createDataFrame([], "url string, id long")
        top = known.agg(F.max("id")).collect()[0][0]
        fresh = urls.join(known.select("url"), "url", "left_anti")
        numbered = dense_index(fresh, "url", "_idx").select(
            "url", (F.col("_idx") + F.lit((-1 if top is None else int(top)) + 1)).alias("id")
        )
        numbered.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(ids_path)
        linked.unpersist()

    _run(targets.writeStream.foreachBatch(assign), f"{run_dir}/_checkpoint")
    return spark.read.parquet(ids_path).select("url", "id").distinct()


def stream_in_link_counts(spark: SparkSession, tables: str, run_dir: str | None = None, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Per target URL, how many documents' current fetches link to it.

    Each document's current fetch and targets live in streaming state; a
    newer fetch emits +1 for added and -1 for dropped targets, and the
    counts are the sums of those changes.
    """
    run_dir = run_dir or new_run_dir(spark, "stream_in_link_counts")
    out = f"{run_dir}/deltas"
    decoded = _decoded_fetches(spark, tables, crawl_stream(spark, tables, batch_bytes))
    fetch_rows = decoded.select(
        "doc_id", F.unix_micros("fetched_at").alias("fetched_us"), fetch_targets(decoded).alias("targets")
    )
    deltas = fetch_rows.groupBy("doc_id").applyInPandasWithState(
        current_fetch_deltas, DELTA_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    _run(deltas.writeStream.format("parquet").outputMode("append").option("path", out), f"{run_dir}/_checkpoint")
    counts = spark.read.schema(DELTA_SCHEMA).parquet(out).groupBy("url").agg(F.sum("delta").alias("linking_docs"))
    return counts.filter(F.col("linking_docs") > 0).select("url", F.col("linking_docs").cast("long"))
