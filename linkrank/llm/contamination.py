"""Finding benchmark items inside documents.

An item is contained in a document if the document has most of its word
shingles, however long it is.  Items are split by size.  An item's MinHash
sketch holds its smallest shingle hashes, as many as make sure that every
document with enough of the item has one of them, so no containment is missed.
Exact shingle sets then decide.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from linkrank.context import cut_lineage

#: Rows of (id, hash) up to which a checked table is sent to every executor.
BROADCAST_BYTES = 32 << 20


def _small_or_shuffled(table: DataFrame) -> DataFrame:
    """Broadcast a table of at most ``BROADCAST_BYTES``, at eight bytes for each number
    and each element of an array."""
    values = F.lit(0)
    for column in table.schema:
        values = values + (F.size(column.name) if isinstance(column.dataType, ArrayType) else F.lit(1))
    held = table.agg(F.sum(values)).first()[0] or 0
    return F.broadcast(table) if 8 * held <= BROADCAST_BYTES else table


def word_shingles(text: str | Column, size: int = 5) -> Column:
    """Hashes of all runs of ``size`` words, in order.  Words are runs of
    letters and digits in lower case."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    # The words are bound once, as the variable of a one-element array.
    return F.get(
        F.transform(
            F.array(words),
            lambda w: F.when(F.size(w) < size, F.array().cast("array<bigint>")).otherwise(
                F.transform(
                    F.sequence(F.lit(0), F.greatest(F.size(w) - size, F.lit(0))),
                    lambda i: F.xxhash64(*(F.get(w, i + j) for j in range(size))),
                )
            ),
        ),
        0,
    )


def contained_items(
    docs: DataFrame, items: DataFrame, text: str = "text", shingle: int = 5, containment: float = 0.8
) -> DataFrame:
    """Pairs of a document and an item that it contains.

    Returns ``doc_id``, ``item_id``, the number of the item's distinct
    ``shingles`` and how many of them the document has (``shared``), for all
    pairs where that is at least the share ``containment``.  Items and texts
    that are null or shorter than a shingle match nothing, and rows without an
    id are left out.
    """
    sized = cut_lineage(
        items.where(F.col("item_id").isNotNull() & F.col(text).isNotNull())
        .select("item_id", F.array_sort(F.array_distinct(word_shingles(text, shingle))).alias("item"))
        .where(F.size("item") > 0).distinct()
    )
    # Sizes 2**k to 2**(k + 1) - 1 share the sketch size that the largest needs.
    largest = F.pow(F.lit(2), F.floor(F.log2(F.size("item"))) + 1) - 1
    kept = (F.floor(largest * (1 - containment) + 1e-9) + 1).cast("int")
    sketch = cut_lineage(sized.select("item_id", F.explode(F.slice("item", F.lit(1), kept)).alias("hash")))
    texts = docs.where(F.col("doc_id").isNotNull() & F.col(text).isNotNull()).select("doc_id", F.col(text).alias("text"))
    candidates = cut_lineage(
        texts.select("doc_id", F.explode(word_shingles("text", shingle)).alias("hash"))
        .join(_small_or_shuffled(sketch), "hash")
        .select("doc_id", "item_id").distinct()
    )
    return (
        texts.join(_small_or_shuffled(candidates.groupBy("doc_id").agg(F.collect_set("item_id").alias("items"))), "doc_id")
        .select("doc_id", F.array_distinct(word_shingles("text", shingle)).alias("doc"), F.explode("items").alias("item_id"))
        .join(_small_or_shuffled(sized), "item_id")
        .select("doc_id", "item_id", F.size("item").alias("shingles"), F.size(F.array_intersect("item", "doc")).alias("shared"))
        .where(F.col("shared") >= F.col("shingles") * containment - 1e-9)
        .distinct()
    )
