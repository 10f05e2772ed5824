"""Corpus preparation jobs over the tables of one folder.

Every job is a function of the session and the folder that holds ``documents``,
``labels``, ``benchmark``, ``embeddings``, ``conversations`` and ``pages`` as Parquet.
Tokenizer files come from the folder that ``TOKENIZER_DIR`` names, unless a path
is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.chat import speaker_perspectives
from linkrank.llm.clusters import cluster_vectors
from linkrank.llm.contamination import contained_items
from linkrank.llm.infilling import infilling_examples, restored_text
from linkrank.llm.language import language_samples, predicted_language
from linkrank.llm.near_duplicates import near_duplicate_classes
from linkrank.llm.packing import pack_documents
from linkrank.llm.page_text import main_text
from linkrank.llm.quality import fit_quality, quality_score
from linkrank.llm.repeats import remove_repeated_passages
from linkrank.llm.suffixes import shared_passages
from linkrank.llm.token_counts import token_count
from linkrank.llm.topk import integer_components, top_inner_products


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """Whether a document is kept from training: one in three, by ``doc_id``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs.where(~held_out()), read_table(spark, tables_dir, "labels"))
    return docs.select("doc_id", held_out().alias("held_out"), quality_score("text", model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best inner products with each vector whose id 50 divides."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", integer_components("embedding").alias("components"))
    return top_inner_products(vectors.where("vec_id % 50 = 0"), vectors, 5)


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of at least 50 words that documents share."""
    return shared_passages(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return contained_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def packed_sequences(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), model_path or tokenizer_path("word_bpe_49k.json"))


def conversation_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation rendered from the perspective of each speaker."""
    return speaker_perspectives(read_table(spark, tables_dir, "conversations"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    found = predicted_language("text", language_samples(docs.where(~held_out())))
    return docs.select("doc_id", held_out().alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and checksum of the words left in every document once repeated
    passages are cut."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id", "cut.n_words", "cut.n_removed", F.sha2("cut.kept", 256).alias("kept_sha256")
    )


def document_token_counts(spark: SparkSession, tables_dir: str, model_path: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document."""
    tokens = token_count("text", model_path or tokenizer_path("piece_bpe_32k.model"))
    return (
        read_table(spark, tables_dir, "documents")
        .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), tokens.alias("n_tokens"))
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_text(read_table(spark, tables_dir, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_infilling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checksums of every document's fill-in-the-middle example and of the text
    restored from it."""
    examples = infilling_examples(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return examples.select(
        "doc_id", "example.n", "example.form", "example.prefix_chars", "example.middle_chars",
        F.sha2("example.output", 256).alias("output_sha256"),
        F.sha2(restored_text("example.output", "example.form"), 256).alias("restored_sha256"),
    )


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every embedding, from five rounds of exact k-means."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", integer_components("embedding").alias("components"))
    return cluster_vectors(vectors).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"),
    )
