"""Removing word passages that occur more than once in a corpus.

Every window of a fixed number of words gets a Rabin-Karp hash.  Equal windows
meet through one shuffle of packed hashes, and repeated windows merge into the
longest intervals of words to remove.

The shuffle moves nine bytes a window instead of a row: tasks read texts in
blocks, keep one copy of each hash a block, and pack the sorted hashes by
bucket, so a passage that fills a third of the corpus sends one entry a block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkrank.context import bound_batches, cut_lineage
from linkrank.llm.words import pieces, split_words

BLOCK_BYTES = 4 << 20
BUCKET_WINDOWS = 2_000_000
#: The place of a hash that is known to repeat already, by the bytes that a place takes.
NOWHERE = {3: (1 << 24) - 1, 4: (1 << 32) - 1}

_PACKED = "bucket long, block long, kind int, hashes binary, places binary"


def _pack(values: np.ndarray, width: int) -> bytes:
    """Little-endian integers of ``width`` bytes each."""
    raw = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1)
    return raw[:, :width].tobytes()


def _unpack(data: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(data) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(-1, width)
    return out.view(np.uint64).ravel()


def _pack_windows(size: int, bits: int):
    """Rows of packed window hashes (kind 0), of windows known to repeat
    inside their block (kind 1), and of the texts of a block (kind 2)."""
    spare = max(0, 16 - bits)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            for begin, texts in pieces(batch.column(1), BLOCK_BYTES):
                words = split_words(texts)
                start, hashes = words.windows(words.hashes(), size)
                if not len(start):
                    continue
                own = keys[begin : begin + len(texts)].tobytes()
                # The number follows from the texts, so a task that runs again gives the same.
                block = int.from_bytes(blake2b(own, digest_size=8).digest(), "little", signed=True)
                home = block % (1 << bits)
                order = np.argsort(hashes)
                hashes, places = hashes[order], start[order].astype(np.uint64)
                new = np.concatenate([[True], hashes[1:] != hashes[:-1]])
                again = ~(new & np.concatenate([new[1:], [True]]))
                rows = [(home, block, 2, own, words.first.astype(np.int64).tobytes())]
                if again.any():
                    rows.append((home, block, 1, b"", places[again].astype(np.uint32).tobytes()))
                width = 3 if len(words.start) < NOWHERE[3] else 4
                places[again] = NOWHERE[width]
                hashes, places = hashes[new], places[new]
                bucket = (hashes >> np.uint64(64 - bits)).astype(np.int64)
                edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
                for a, b in zip(edges[:-1], edges[1:]):
                    upper = (hashes[a:b] >> np.uint64(48)).astype(np.int64) & ((1 << spare) - 1)
                    counts = np.bincount(upper, minlength=1 << spare).astype(np.uint32)
                    rows.append((int(bucket[a]), block, 0, counts.tobytes() + _pack(hashes[a:b], 6), bytes([width]) + _pack(places[a:b], width)))
                yield _batch(rows)

    return pack


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary())
    columns = zip(*rows) if rows else [[]] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["bucket", "block", "kind", "hashes", "places"])


def _find_repeated(bits: int):
    """Compare the hashes of one bucket over all blocks, and give the places
    of those that several blocks hold."""
    head = 4 << max(0, 16 - bits)

    def find(table: pa.Table) -> pa.Table:
        rows = [tuple(r.values()) for r in table.to_pylist()]
        out = [r for r in rows if r[2]]
        packed = [r for r in rows if not r[2]]
        if packed:
            values, places = [], []
            for _, _, _, hashes, where in packed:
                counts = np.frombuffer(hashes[:head], np.uint32)
                upper = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
                values.append(_unpack(hashes[head:], 6) | (upper << np.uint64(48)))
                place = _unpack(where[1:], where[0]).astype(np.int64)
                places.append(np.where(place == NOWHERE[where[0]], -1, place))
            owner = np.repeat(np.arange(len(packed)), [len(v) for v in values])
            value, place = np.concatenate(values), np.concatenate(places)
            order = np.argsort(value)
            same = value[order][1:] == value[order][:-1]
            repeated = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
            repeated = np.sort(repeated[place[repeated] >= 0])
            edges = np.searchsorted(owner[repeated], np.arange(len(packed) + 1))
            for (bucket, block, *_), a, b in zip(packed, edges[:-1], edges[1:]):
                if b > a:
                    out.append((bucket, block, 1, b"", place[repeated[a:b]].astype(np.uint32).tobytes()))
        return pa.Table.from_batches([_batch(out)])

    return find


def _intervals(size: int):
    """Turn the repeated windows of one block into intervals of words of each text."""

    def merge(table: pa.Table) -> pa.Table:
        rows = table.select(["kind", "hashes", "places"]).to_pylist()
        places = [np.frombuffer(r["places"], np.uint32) for r in rows if r["kind"] == 1]
        found = {}
        if places:
            place = np.unique(np.concatenate(places)).astype(np.int64)
            texts, first = next((np.frombuffer(r["hashes"], np.int64), np.frombuffer(r["places"], np.int64)) for r in rows if r["kind"] == 2)
            edges = np.searchsorted(place, first)
            for i in np.flatnonzero(np.diff(edges)):
                begin = place[edges[i] : edges[i + 1]] - first[i]
                apart = np.flatnonzero(np.diff(begin) > size)
                low = begin[np.concatenate([[0], apart + 1])]
                high = begin[np.concatenate([apart, [len(begin) - 1]])] + size
                found[int(texts[i])] = np.stack([low, high], 1).tobytes()
        return pa.table({"text_key": pa.array(found.keys(), pa.int64()), "spans": pa.array(found.values(), pa.binary())})

    return merge


@F.arrow_udf(StructType().add("kept", "string").add("n_words", "long").add("n_removed", "long"))
def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    kept, total, removed = [pa.array([], pa.string())], [], []
    for begin, run in pieces(texts):
        left = []
        for text, span in zip(run, spans.slice(begin, len(run))):
            words = (text or b"").split()  # bytes, so that only the six spaces split words
            total.append(len(words))
            if span.is_valid:
                parts, at = [], 0
                for low, high in np.frombuffer(span.as_py(), np.int64).reshape(-1, 2):
                    parts += words[at:low]
                    at = high
                words = parts + words[at:]
            left.append(b" ".join(words))
            removed.append(total[-1] - len(words))
        kept.append(pa.array(left, pa.string()))
    return pa.StructArray.from_arrays(
        [pa.concat_arrays(kept), pa.array(total, pa.int64()), pa.array(removed, pa.int64())], ["kept", "n_words", "n_removed"]
    )


def remove_repeated_passages(docs: DataFrame, text: str = "text", window: int = 35, into: str = "cut") -> DataFrame:
    """Cut every word that a repeated window of ``window`` words covers.

    A window repeats if the same words also start anywhere else in ``docs``,
    in the same text or in another.  All rows and columns stay; the struct
    ``into`` (in place of a column of that name) holds the words that are
    left, joined by single spaces (``kept``), the number of words before, and the number
    removed.  Null and empty texts have no words.  Repeated rows repeat each
    other's windows.
    """
    bound_batches(docs.sparkSession)
    size = docs.select(F.sum(F.octet_length(text)).alias("n")).first()["n"] or 0
    bits = max(5, math.ceil(math.log2(size / 6 / BUCKET_WINDOWS + 1)))
    long_texts = docs.where(F.octet_length(text) >= 2 * window - 1)
    spans = (
        long_texts.select(F.xxhash64(text).alias("text_key"), F.col(text).cast("binary"))
        .mapInArrow(_pack_windows(window, bits), _PACKED)
        .groupBy("bucket").applyInArrow(_find_repeated(bits), _PACKED)
        .groupBy("block").applyInArrow(_intervals(window), "text_key long, spans binary")
        .groupBy("text_key").agg(F.first("spans").alias("spans"))
    )
    # Without the grouping in its plan, the join can split the copies of one text over tasks.
    spans = cut_lineage(spans)
    rows = docs.select(F.struct(*(f"`{c}`" for c in docs.columns if c != into)).alias("row"), F.xxhash64(text).alias("text_key"))
    return (
        rows.join(spans, "text_key", "left")
        .withColumn("cut", _cut.asNondeterministic()(F.col(f"row.`{text}`").cast("binary"), "spans"))
        .select("row.*", F.col("cut").alias(into))
    )
