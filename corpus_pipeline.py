"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept.  A stage's result is
written as Parquet, so nothing is computed twice, and a run that stopped goes on
from its last complete stage.

Rows are told apart by their place in the files of ``docs``, so those that share a
``doc_id``, or have none, are documents of their own.  A null text counts as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.context import RunFolder, cut_lineage, input_versions, resumed_run_dir
from linkrank.llm.contamination import contained_items
from linkrank.llm.jobs import read_table, tokenizer_path
from linkrank.llm.language import UNKNOWN, language_samples, predicted_language
from linkrank.llm.near_duplicates import near_duplicate_classes
from linkrank.llm.packing import pack_documents
from linkrank.llm.repeats import remove_repeated_passages


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without a letter, and set ``lang`` to the language found.

    If no document has a language to learn from, ``lang`` stays as it is.
    """
    samples = language_samples(docs)
    if not samples:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = predicted_language("text", samples)
    return docs.withColumn("lang", found["lang"]).where(F.col("lang") != UNKNOWN).select(docs.columns)


def _placed(docs: DataFrame) -> DataFrame:
    """Add ``row_key``, a key for each row of a table read from files."""
    return docs.withColumn("row_key", F.xxhash64("_metadata.file_path", "_metadata.row_index"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate class, that with the smallest id."""
    placed = _placed(docs)
    classes = near_duplicate_classes(placed.select(F.col("row_key").alias("doc_id"), "text"))
    members = cut_lineage(classes.withColumnRenamed("doc_id", "row_key").join(placed.select("row_key", "doc_id"), "row_key"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))
    kept = members.groupBy("class_id").agg(F.count("*").alias("n"), first.alias("kept")).where("n > 1")
    extra = members.join(kept, "class_id").where("row_key != kept.row_key").select("row_key")
    return placed.join(extra, "row_key", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 35 words and more that occur again.  Texts without one
    stay as they are, and documents of which nothing is left go."""
    cut = remove_repeated_passages(docs, into="cut_words")
    changed = F.col("cut_words.n_removed") > 0
    text = F.when(changed, F.col("cut_words.kept")).otherwise(F.col("text"))
    return (
        cut.where(~changed | (F.col("cut_words.kept") != ""))
        .withColumn("text", text)
        .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
        .select(docs.columns)
    )


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    placed = _placed(docs)
    leaks = contained_items(placed.select(F.col("row_key").alias("doc_id"), "text"), read_table(spark, tables_dir, "benchmark"))
    return placed.join(leaks.select(F.col("doc_id").alias("row_key")), "row_key", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place what is left in training sequences."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    inputs = input_versions(spark, *(f"{tables_dir.rstrip('/')}/{name}.parquet" for name in ("documents", "benchmark")))
    folder = RunFolder(spark, resumed_run_dir(spark, "corpus", STAGES[-1][0], *inputs), *inputs)
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = folder.read(name) or folder.write(name, stage(spark, docs, tables_dir))
    return docs
