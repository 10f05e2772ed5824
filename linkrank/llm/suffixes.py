"""Finding passages that documents share, with a sparse suffix array.

Only suffixes that start at selected words are kept: those whose hash is the
smallest in some stretch of text, so equal passages select equal words.
Suffixes that begin alike can still share too little, so they are grouped again
by all that a passage around their first words can hold.  Each group is put in the
order of its documents, neighbours form matches, and each match grows to the left and right as long as
the words agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkrank.context import bound_batches, cut_lineage
from linkrank.llm.words import mix, pieces, powers, split_words

#: One word is selected from every so many at least.
STRETCH = 16

#: Words whose hash selects a suffix.
SEED_WORDS = 6

#: Suffixes that begin alike and are sorted in one task.
SORTED_TOGETHER = 10_000

#: Bits of the map that keeps most suffixes without a match out of the shuffle.
MAP_BITS = 1 << 26

_LENGTHS = StructType().add("left", "integer").add("right", "integer")


def _selected(values: np.ndarray) -> np.ndarray:
    """Places of the values that are smallest in some run of ``STRETCH``."""
    low = values
    for step in (1, 2, 4, 8):
        low = np.minimum(low[:-step], low[step:]) if len(low) > step else low[:0]
    if not len(low):
        return np.zeros(0, np.int64)
    edge = np.zeros(STRETCH - 1, np.uint64)
    high = np.concatenate([edge, low, edge])
    for step in (1, 2, 4, 8):
        high = np.maximum(high[:-step], high[step:])
    return np.flatnonzero(high == values)


def _key_map(keys: DataFrame) -> np.ndarray:
    """A bit for each remainder of ``key`` by ``MAP_BITS`` that occurs: at most
    ``MAP_BITS`` / 8 bytes, however many keys there are."""
    bit = F.pmod("key", F.lit(MAP_BITS)) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
    found = np.zeros((MAP_BITS // 2**15, 2**12), np.uint8)
    for row in parts:
        found[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return found.ravel()


def _marked(hashes: np.ndarray, key_map: np.ndarray) -> np.ndarray:
    """Which hashes have their bit in a map; the others are surely not in its keys."""
    bit = (hashes % np.uint64(MAP_BITS)).astype(np.int64)
    return (key_map[bit >> 3] >> (bit & 7)) & 1 == 1


def _texts_of(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``texts`` joined with the rows of ``wanted``, by ``doc_id``.  Most texts without
    such a row are dropped where they are read, before the shuffle."""
    key = F.xxhash64("doc_id").alias("key")
    key_map = _key_map(wanted.select(key))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mask = _marked(batch.column(2).to_numpy().view(np.uint64), key_map)
            yield batch.filter(pa.array(mask)).select(["doc_id", "text"])

    return texts.select("doc_id", "text", key).mapInArrow(keep, "doc_id long, text binary").join(wanted, "doc_id")


def _suffixes(begin_words: int, shared: np.ndarray | None = None):
    """Selected suffixes: the hash of their first words, and ``around``, the
    hash of all words that a passage with these first words can reach.  With the
    map ``shared``, those whose key is surely not in it are left out."""

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for at, run in pieces(batch.column(1)):
                words = split_words(run)
                hashes = words.hashes()
                start, seeds = words.windows(hashes, SEED_WORDS)
                values = np.full(len(hashes), 2**64 - 1, np.uint64)
                values[start] = seeds
                first, keys = words.windows(hashes, begin_words)
                chosen = np.isin(first, _selected(values), assume_unique=True)
                first, keys = first[chosen], keys[chosen]
                if shared is not None:
                    marked = _marked(keys, shared)
                    first, keys = first[marked], keys[marked]
                text = words.text[first]
                low = np.maximum(first - STRETCH + 1, words.first[text])
                high = np.minimum(first + begin_words + STRETCH - 1, words.first[text + 1])
                up, down = powers(len(hashes))
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up)])
                around = mix((sums[high] - sums[low]) * down[low] ^ mix(((first - low) * 256 + high - first).astype(np.uint64), 9), 10)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[at + text]), pa.array(first - words.first[text]), pa.array(keys.view(np.int64)), pa.array(around.view(np.int64))],
                    ["doc_id", "start", "key", "around"],
                )

    return suffixes


def _passages(least: int):
    """Hashes of every run of ``least`` words that holds the first words of a
    suffix, with the place of the suffix in it."""

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, starts = batch.column(0).to_numpy(), batch.column(2).to_pylist()
            for at, run in pieces(batch.column(1)):
                words = split_words(run)
                begin, values = words.windows(words.hashes(), least)
                first = np.concatenate([words.first[i] + np.array(starts[at + i], np.int64) for i in range(len(run))])
                text = np.repeat(np.arange(len(run)), [len(starts[at + i]) for i in range(len(run))])
                for before in range(STRETCH):
                    place = np.searchsorted(begin, first - before)
                    there = np.flatnonzero(np.append(begin, -1)[place] == first - before)
                    there = there[first[there] - before >= words.first[text[there]]]
                    keys = mix(values[place[there]], 11 + before)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[at + text[there]]), pa.array((first - words.first[text])[there]), pa.array(keys.view(np.int64))],
                        ["doc_id", "start", "key"],
                    )

    return passages


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the words before and after each end of a match, nearest first."""
    for batch in batches:
        rows = batch.column(1).to_pylist()
        out: list[tuple] = []
        for at, run in pieces(batch.column(0)):
            words = split_words(run)
            hashes = words.hashes()
            for i in range(len(run)):
                own = hashes[words.first[i] : words.first[i + 1]]
                for ask in rows[at + i]:
                    before = own[max(0, ask["low"] - STRETCH) : ask["low"]][::-1]
                    out.append((ask["match"], ask["side"], before.tobytes(), own[ask["high"] : ask["high"] + STRETCH].tobytes()))
        columns = zip(*out) if out else [[]] * 4
        types = (pa.int64(), pa.int32(), pa.binary(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["match", "side", "before", "behind"])


def _common(a: bytes, b: bytes) -> int:
    size = min(len(a), len(b)) // 8
    differ = np.flatnonzero(np.frombuffer(a, np.uint64, size) != np.frombuffer(b, np.uint64, size))
    return int(differ[0]) if len(differ) else size


@F.arrow_udf(_LENGTHS)
def _grown(before: pa.Array, other_before: pa.Array, behind: pa.Array, other_behind: pa.Array) -> pa.Array:
    left = [_common(a, b) for a, b in zip(before.to_pylist(), other_before.to_pylist())]
    right = [_common(a, b) for a, b in zip(behind.to_pylist(), other_behind.to_pylist())]
    return pa.StructArray.from_arrays([pa.array(left, pa.int32()), pa.array(right, pa.int32())], ["left", "right"])


def shared_passages(docs: DataFrame, text: str = "text", least: int = 50) -> DataFrame:
    """Passages of at least ``least`` words that different documents share.

    Returns ``doc_id``, ``start`` (words before the passage), ``n_words`` and
    ``other_id``, one document that has a part of it.  Every shared passage of
    ``least`` words is found as a whole, however many documents have parts of it.
    Overlapping matches are one passage, so it may
    also join matches with several documents, each at least
    ``least`` words long.  Null and short texts share nothing,
    rows without a ``doc_id`` are left out, and rows of equal ``doc_id`` are
    copies of one document.
    """
    bound_batches(docs.sparkSession)
    begin_words = least - STRETCH + 1
    if begin_words < SEED_WORDS:
        raise ValueError(f"passages of fewer than {SEED_WORDS + STRETCH - 1} words can't be found")
    texts = docs.where(F.col("doc_id").isNotNull() & (F.octet_length(text) >= 2 * least - 1)).select(
        F.col("doc_id").cast("long"), F.col(text).cast("binary").alias("text")
    )
    columns = "doc_id long, start long, key long, around long"
    alike = cut_lineage(
        texts.mapInArrow(_suffixes(begin_words), columns).select("doc_id", "key").groupBy("key").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .where("first != last").select("key", "n")
    )
    suffixes = texts.mapInArrow(_suffixes(begin_words, _key_map(alike)), columns)
    shared = cut_lineage(suffixes.join(alike, "key").select("doc_id", "start", "key", "around", "n"))
    # Two suffixes are simply compared.  Of more, those with equal surroundings
    # share all their passages, so two of them, of different documents if there
    # are any, stand for the others.
    place = F.struct("doc_id", "start")
    several = shared.where("n > 2")
    mixed = several.groupBy("key").agg(F.min("around").alias("low"), F.max("around").alias("high")).where("low != high").select("key")
    standing = cut_lineage(
        several.join(mixed, "key", "left_semi").groupBy("key", "around").agg(F.min(place).alias("a"), F.max(place).alias("b"))
        .select(F.explode(F.array_distinct(F.array("a", "b"))).alias("s")).groupBy("s.doc_id").agg(F.collect_list("s.start").alias("starts"))
    )
    around_them = cut_lineage(
        _texts_of(texts, standing).select("doc_id", "text", "starts").mapInArrow(_passages(least), "doc_id long, start long, key long")
    )
    # Groups of one document say nothing about others, unless surroundings are equal.
    entries = (
        shared.select("doc_id", "start", F.when(F.col("n") == 2, F.col("key")).otherwise(F.col("around")).alias("key"), F.lit(True).alias("equal"))
        .union(around_them.withColumn("equal", F.lit(False)))
    )
    groups = cut_lineage(
        entries.groupBy("key").agg(F.count("*").alias("n"), F.min(place).alias("first"), F.max("doc_id").alias("last"), F.max("equal").alias("same"))
        .where("n > 1 and (same or first.doc_id != last)").select("key", "n", "first")
    )
    # Large groups are sorted in several tasks; the first of each part is
    # compared with the first of the whole group.
    part = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("n") / SORTED_TOGETHER))
    order = Window.partitionBy("key", "part").orderBy("doc_id", "start")
    other = F.coalesce(F.lag(F.struct("doc_id", "start")).over(order), "first")
    matched = (
        entries.join(groups, "key").withColumn("part", part).repartition("key", "part").withColumn("other", other)
        .select("doc_id", "start", F.col("other.doc_id").alias("other_id"), (F.col("other.start") - F.col("start")).alias("shift"))
        .where("doc_id != other_id or shift != 0").distinct()
    )
    # Suffixes that match the same document at the same distance are one match
    # while their first words touch.
    along = Window.partitionBy("doc_id", "other_id", "shift").orderBy("start")
    gap = F.coalesce(F.col("start") - F.lag("start").over(along) > begin_words, F.lit(False))
    matches = cut_lineage(
        matched.withColumn("gap", gap).withColumn("run", F.sum(F.col("gap").cast("int")).over(along))
        .groupBy("doc_id", "other_id", "shift", "run").agg(F.min("start").alias("low"), (F.max("start") + begin_words).alias("high"))
        .withColumn("match", F.xxhash64("doc_id", "other_id", "shift", "run"))
    )
    asked = cut_lineage(matches.select(
        F.explode(F.array(
            F.struct("doc_id", F.struct("match", F.lit(0).alias("side"), "low", "high").alias("ask")),
            F.struct(F.col("other_id").alias("doc_id"), F.struct(
                "match", F.lit(1).alias("side"), (F.col("low") + F.col("shift")).alias("low"), (F.col("high") + F.col("shift")).alias("high")
            ).alias("ask")),
        )).alias("a")
    ).groupBy("a.doc_id").agg(F.collect_list("a.ask").alias("asks")))
    around = cut_lineage(
        _texts_of(texts, asked).select("text", "asks")
        .mapInArrow(_surroundings, "match long, side int, before binary, behind binary")
    )
    ends = around.where("side = 0").join(
        around.where("side = 1").select("match", F.col("before").alias("before_2"), F.col("behind").alias("behind_2")), "match"
    ).select("match", _grown("before", "before_2", "behind", "behind_2").alias("more"))
    low, high = F.col("low") - F.col("more.left"), F.col("high") + F.col("more.right")
    spans = matches.join(ends, "match").where(high - low >= least).select(F.explode(F.array(
        F.struct("doc_id", low.alias("low"), high.alias("high"), "other_id"),
        F.struct(F.col("other_id").alias("doc_id"), (low + F.col("shift")).alias("low"), (high + F.col("shift")).alias("high"), F.col("doc_id").alias("other_id")),
    )).alias("s")).select("s.*").distinct()
    by_place = Window.partitionBy("doc_id").orderBy("low", "high", "other_id")
    apart = F.col("low") > F.max("high").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
        .withColumn("passage", F.sum("apart").over(by_place))
        .groupBy("doc_id", "passage")
        .agg(
            F.min("low").alias("start"), (F.max("high") - F.min("low")).alias("n_words"),
            F.coalesce(F.min(F.when(F.col("other_id") != F.col("doc_id"), F.col("other_id"))), F.col("doc_id")).alias("other_id"),
        )
        .where(F.col("n_words") >= least).drop("passage")
    )
