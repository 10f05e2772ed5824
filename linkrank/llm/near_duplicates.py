"""Finding near-duplicate documents by weighted MinHash.

A document is the bag of its five-word shingles.  Its BagMinHash signature has,
for each register, the earliest point of Poisson processes that belong to the
shingles and run as fast as the shingles are frequent; two registers agree with
the probability of the weighted Jaccard similarity of the bags.  Documents that
agree on a band of registers are candidates, and exact bag overlap decides.

Equal bags are one document to the search.  A band group first compares its
members with one leader, the member that meets most others in all its groups:
the source of a family of edited copies comes before the copies.  So a group of
thousands of copies costs a few comparisons a copy.  Where that leaves several
classes in a group, all pairs across them are compared too, first by coarse
counts of their shingles, which rule out most pairs without an error.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StructType

from linkrank.context import bound_batches, cut_lineage
from linkrank.llm.words import CHUNK_BYTES, Words, mix, pieces, split_words

BANDS, ROWS = 20, 4

#: Coarse counts of a bag, and members of a group whose counts meet in one task.
COUNTS, BLOCK = 256, 2048

_SIGNED = StructType().add("bag", "long").add("bands", ArrayType(LongType()))


def bags(words: Words, shingle: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text with their numbers of occurrences:
    arrays of text, shingle hash and count, ordered by text and hash.

    A text of fewer words than a shingle has one shingle of all its words.
    """
    hashes = words.hashes()
    start, values = words.windows(hashes, shingle)
    text = words.text[start]
    for size in range(1, shingle):
        few = np.flatnonzero(np.diff(words.first) == size)
        if len(few):
            value = np.zeros(len(few), np.uint64)
            for i in range(size):
                value = mix(value ^ hashes[words.first[few] + i], size)
            text, values = np.concatenate([text, few]), np.concatenate([values, value])
    order = np.lexsort((values, text))
    text, values = text[order], values[order]
    new = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (values[1:] != values[:-1])])[: len(text)])
    return text[new], values[new], np.diff(np.append(new, len(text)))


def bag_minhash(text: np.ndarray, shingle: np.ndarray, count: np.ndarray, texts: int, registers: int = BANDS * ROWS) -> np.ndarray:
    """BagMinHash signatures, a row of 64-bit registers for each text.

    Counts are split into the levels (0, 1], (1, 2], (2, 4], (4, 8] and so on.
    Each level of each shingle has its own Poisson process, as fast as the
    level is wide, whose points fall on random registers and heights; points
    above the count do not exist for this bag.  So bags share the points up to
    the smaller of their counts.  Processes run in order of time until every
    register has a point and no earlier one can follow.
    """
    levels = np.where(count > 1, np.ceil(np.log2(count)).astype(np.int64), 0) + 1
    element = np.repeat(np.arange(len(text)), levels)
    level = np.arange(len(element)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level == 0, 0, 2.0 ** (level - 1))
    width = np.maximum(low, 1)
    seed = mix(shingle[element] ^ mix(level.astype(np.uint64), 2), 3)
    owner, most = text[element], count[element]
    weight = np.bincount(text, count, texts)
    best = np.full(texts * registers, np.inf)
    value = np.zeros(texts * registers, np.uint64)
    # A limit that nearly always leaves no register empty, raised where it does.
    limit = (np.log(registers) + 3) * registers / np.maximum(weight, 1)
    time = -np.log1p((seed >> np.uint64(11)) * -(2.0**-53)) / width
    running = np.flatnonzero(time <= limit[owner])
    while True:
        while len(running):
            point = mix(seed[running], 4)
            height = low[running] + (point >> np.uint64(40)) * 2.0**-24 * width[running]
            real = running[height < most[running]]
            register = (point[height < most[running]] & np.uint64(0xFFFFFFFF)) * np.uint64(registers) >> np.uint64(32)
            index = owner[real] * registers + register.astype(np.int64)
            np.minimum.at(best, index, time[real])
            first = time[real] == best[index]
            value[index[first]] = seed[real[first]]
            # What a process draws next depends on its own past only, never on the bag.
            seed[running] = mix(seed[running], 5)
            time[running] -= np.log1p((seed[running] >> np.uint64(11)) * -(2.0**-53)) / width[running]
            running = running[time[running] <= limit[owner[running]]]
        empty = np.isinf(best).reshape(texts, registers).any(1) & (weight > 0)
        if not empty.any():
            return value.reshape(texts, registers)
        limit = np.where(empty, limit * 2, limit)
        running = np.flatnonzero(time <= limit[owner])


def _sign(shingle: int):
    def sign(texts: pa.Array) -> pa.Array:
        keys, bands = [], []
        for _, run in pieces(texts):
            text, values, count = bags(split_words(run), shingle)
            signature = bag_minhash(text, values, count, len(run)).reshape(len(run), BANDS, ROWS)
            band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(run), BANDS))
            for i in range(ROWS):
                band = mix(band ^ signature[:, :, i], 6)
            key = np.zeros(len(run), np.uint64)
            np.add.at(key, text, mix(values ^ mix(count.astype(np.uint64), 7), 8))
            empty = np.bincount(text, minlength=len(run)) == 0
            keys.append(pa.array(key.view(np.int64), mask=empty))
            bands.append(pa.FixedSizeListArray.from_arrays(pa.array(band.view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64())))
        none = pa.array([], pa.int64()), pa.array([], pa.list_(pa.int64()))
        return pa.StructArray.from_arrays([pa.concat_arrays([none[0], *keys]), pa.concat_arrays([none[1], *bands])], ["bag", "bands"])

    sign.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(sign, _SIGNED)


def bag_similarity(left: list[bytes | None], right: list[bytes | None], shingle: int = 5) -> np.ndarray:
    """Exact weighted Jaccard similarity of each pair of texts."""
    text, values, count = bags(split_words([t for pair in zip(left, right) for t in pair]), shingle)
    pair = text // 2
    order = np.lexsort((values, pair))
    pair, values, count = pair[order], values[order], count[order]
    both = np.flatnonzero((pair[1:] == pair[:-1]) & (values[1:] == values[:-1]))
    shared = np.bincount(pair[both], np.minimum(count[both], count[both + 1]), len(left))
    return shared / np.maximum(np.bincount(pair, count, len(left)) - shared, 1)


def _alike(shingle: int, similarity: float):
    def alike(left: pa.Array, right: pa.Array) -> pa.Array:
        out, a, b, size = [np.zeros(0, bool)], [], [], 0
        for i, pair in enumerate(zip(left, right)):
            a.append(pair[0].as_py())
            b.append(pair[1].as_py())
            size += len(a[-1]) + len(b[-1])
            if size > CHUNK_BYTES or i == len(left) - 1:
                out.append(bag_similarity(a, b, shingle) >= similarity)
                a, b, size = [], [], 0
        return pa.array(np.concatenate(out))

    alike.__annotations__ = {"left": pa.Array, "right": pa.Array, "return": pa.Array}
    return F.arrow_udf(alike, BooleanType())


def _coarse(shingle: int):
    """How many shingles of each text fall on each of ``COUNTS`` numbers."""

    def coarse(texts: pa.Array) -> pa.Array:
        out = []
        for _, run in pieces(texts):
            text, values, count = bags(split_words(run), shingle)
            place = text * COUNTS + (values % np.uint64(COUNTS)).astype(np.int64)
            out += [c.tobytes() for c in np.bincount(place, count, len(run) * COUNTS).astype(np.int32).reshape(-1, COUNTS)]
        return pa.array(out, pa.binary())

    coarse.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(coarse, "binary")


def _possible(similarity: float):
    """Pairs of different classes that can be similar: two bags share at most
    the sum of the smaller of their coarse counts."""

    def possible(members: pa.Table) -> pa.Table:
        ids, classes, own, low, high = (members.column(c).to_numpy() for c in ("id", "class", "own", "low", "high"))
        counts = np.frombuffer(b"".join(members.column("counts").to_pylist()), np.int32).reshape(-1, COUNTS)
        sizes = counts.sum(1, dtype=np.int64)
        right = np.flatnonzero(own == high)
        across, across_sizes = counts[right], sizes[right]
        a, b = [np.zeros(0, ids.dtype)], [np.zeros(0, ids.dtype)]
        for i in np.flatnonzero(own == low):
            shared = np.minimum(across, counts[i]).sum(1, dtype=np.int64)
            near = shared / np.maximum(across_sizes + sizes[i] - shared, 1) >= similarity
            found = right[near & (classes[right] != classes[i])]
            a.append(np.minimum(ids[found], ids[i]))
            b.append(np.maximum(ids[found], ids[i]))
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    possible.__annotations__ = {"members": pa.Table, "return": pa.Table}
    return possible


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest id that each id of ``edges`` (``a``, ``b``) is linked to:
    columns ``id`` and ``label``.

    Every round takes the smallest label among the neighbours and then the
    label of that label, so the number of rounds grows with the logarithm of
    the longest chain.
    """
    both = cut_lineage(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    labels = cut_lineage(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("a")).alias("label")))
    while True:
        heard = both.join(labels, F.col("b") == F.col("id")).select(F.col("a").alias("id"), "label")
        lowest = heard.union(labels).groupBy("id").agg(F.min("label").alias("low"))
        jump = labels.select(F.col("id").alias("low"), F.col("label").alias("lower"))
        after = cut_lineage(
            lowest.join(jump, "low").join(labels, "id")
            .select("id", F.least("low", "lower").alias("label"), (F.least("low", "lower") < F.col("label")).alias("moved"))
        )
        labels = after.select("id", "label")
        if after.where("moved").isEmpty():
            return labels


def near_duplicate_classes(docs: DataFrame, text: str = "text", shingle: int = 5, similarity: float = 0.8) -> DataFrame:
    """The class of near duplicates of each document.

    Returns ``doc_id`` and ``class_id``, the smallest ``doc_id`` of the class.
    Two documents are linked if the bags of their five-word shingles have a
    weighted Jaccard similarity of at least ``similarity``, and a class is all
    that links connect.  Texts without words are alone in their class; texts
    shorter than a shingle match if they are equal word for word.  Rows
    without a ``doc_id`` are left out, and rows of equal ``doc_id`` count as
    one document.
    """
    bound_batches(docs.sparkSession)
    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.col(text).cast("binary").alias("text"))
    signed = cut_lineage(texts.select("doc_id", _sign(shingle)("text").alias("s")).select("doc_id", "s.*"))
    # Tables that are only read, not grouped, let a join split the rows of a common key.
    unique = cut_lineage(
        signed.where("bag is not null").groupBy("bag").agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"))
    )
    banded = unique.select("id", F.explode("bands").alias("key"))
    sizes = cut_lineage(banded.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"))
    grouped = cut_lineage(banded.join(sizes, "key").select("key", "id", "n"))
    met = cut_lineage(grouped.groupBy("id").agg(F.sum("n").alias("met")))
    first = F.max(F.struct("met", F.xxhash64("id").alias("order"), "id"))
    leaders = cut_lineage(grouped.join(met, "id").groupBy("key").agg(first.alias("leader")).select("key", F.col("leader.id").alias("leader")))
    led = grouped.join(leaders, "key").where("id != leader")

    def linked(pairs: DataFrame) -> DataFrame:
        pairs = cut_lineage(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        needed = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        wanted = texts.join(needed, "doc_id", "left_semi").where("text is not null")
        return cut_lineage(
            pairs.join(wanted.select(F.col("doc_id").alias("a"), F.col("text").alias("left")), "a")
            .join(wanted.select(F.col("doc_id").alias("b"), F.col("text").alias("right")), "b")
            .where(_alike(shingle, similarity)("left", "right"))
            .select("a", "b")
        )

    links = linked(led.select(F.col("id").alias("a"), F.col("leader").alias("b")))
    labels = connected_components(links)
    classed = led.where("n > 2").join(labels, "id", "left").select("key", "id", "n", F.coalesce("label", "id").alias("class"))
    split = cut_lineage(classed.groupBy("key").agg(F.min("class").alias("least"), F.max("class").alias("most")).where("least != most").select("key"))
    waiting = cut_lineage(classed.join(split, "key"))
    counts = cut_lineage(
        texts.where("text is not null").join(waiting.select(F.col("id").alias("doc_id")).distinct(), "doc_id")
        .select(F.col("doc_id").alias("id"), _coarse(shingle)("text").alias("counts"))
    )
    blocks = F.ceil(F.col("n") / BLOCK).cast("long")
    met_blocks = (
        waiting.withColumn("own", F.pmod(F.xxhash64("id"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .select("key", "id", "class", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )
    kind = docs.schema["doc_id"].dataType.simpleString()
    possible = met_blocks.join(counts, "id").groupBy("key", "low", "high").applyInArrow(_possible(similarity), f"a {kind}, b {kind}")
    more = linked(possible)
    if not more.isEmpty():
        labels = connected_components(links.union(more))
    members = unique.select("bag", "id").join(labels, "id", "left").select("bag", F.coalesce("label", "id").alias("class_id"))
    return (
        signed.select("doc_id", "bag").join(cut_lineage(members), "bag", "left")
        .groupBy("doc_id").agg(F.coalesce(F.min("class_id"), F.col("doc_id")).alias("class_id"))
    )
