"""Packing documents into training sequences of a fixed number of tokens.

Texts become token ids in the tasks that read them; only lengths and checksums
go on.  Each packing task then places a share of the pieces by best fit.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator
from itertools import chain
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from linkrank.context import bound_batches, cut_lineage
from linkrank.llm.words import kept_in_worker, pieces

CACHED_WORDS = 700_000
ENCODED_TOGETHER = 4_096
WORDS_PER_TEXT = 16
TASK_TOKENS = 40_000_000

_PIECES = ArrayType(StructType().add("piece", "integer").add("start", "long").add("length", "long").add("ids_crc32", "long"))


class WordIds(dict):
    """Token ids, as little-endian 32-bit integers, of the words met so far."""

    def __init__(self, model: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(model)
        added = self.tokenizer.get_added_tokens_decoder().items()
        plain = [(i, t.content) for i, t in added if t.special and not (t.lstrip or t.rstrip or t.single_word or t.normalized)]
        self.mark_id, self.mark = plain[-1] if plain else (None, None)

    def add(self, words: set[bytes]) -> None:
        """Look up the words not met yet.  A word and the punctuation after it
        are separate to the tokenizer, and so is case, so both share stems."""
        if len(self) > CACHED_WORDS:
            self.clear()
        split = {word: self._split(word) for word in words if word not in self}
        new = [part for part in set(chain.from_iterable(split.values())) if part not in self]
        for at in range(0, len(new), ENCODED_TOGETHER):
            self._encode(new[at : at + ENCODED_TOGETHER])
        for word, (stem, tail) in split.items():
            if word not in self:
                self[word] = self[stem] + self[tail] if tail else self[stem]

    def _encode(self, parts: list[bytes]) -> None:
        """Encode parts, several in one text with a special token behind each, as
        a text costs the tokenizer more than a word."""
        texts = [part.decode() for part in parts]
        if self.mark:
            runs = (texts[i : i + WORDS_PER_TEXT] for i in range(0, len(texts), WORDS_PER_TEXT))
            found = self.tokenizer.encode_batch_fast([self.mark.join([*run, ""]) for run in runs], add_special_tokens=False)
            ids = np.concatenate([np.zeros(0, "<u4"), *(np.array(encoding.ids, "<u4") for encoding in found)])
            ends = np.flatnonzero(ids == self.mark_id) * 4
            # There are more if a part holds the special token itself.
            if len(ends) == len(parts):
                joined, begin = ids.tobytes(), 0
                for part, end in zip(parts, ends.tolist()):
                    self[part] = joined[begin:end]
                    begin = end + 4
                return
        for part, encoding in zip(parts, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            self[part] = pack(f"<{len(encoding.ids)}I", *encoding.ids)

    @staticmethod
    def _split(word: bytes) -> tuple[bytes, bytes]:
        if word.isalpha():
            return word.lower(), b""
        if b"<|" in word:  # may be a special token, which has its own case
            return word, b""
        stem = word.rstrip(b".,;:!?")
        if stem and len(stem) < len(word) and (stem[-1:].isalnum() or stem[-1] > 127 and stem.decode()[-1].isalpha()):
            return stem.lower(), word[len(stem) :]
        return word.lower(), b""


def token_pieces(text: str | Column, model_path: str, sequence: int = 4096, end_id: int = 1) -> Column:
    """The pieces of at most ``sequence`` tokens that each text gives.

    A text is its token ids and then ``end_id``; a null text has only that.
    The struct of a piece holds its number, the ids before it, its length and
    the CRC-32 of its ids as little-endian 32-bit integers.  ``model_path`` is
    a ``tokenizers`` file that the driver can read; its tokenizer must ignore
    case and keep white space, letters and punctuation apart.
    """
    bound_batches()
    with open(model_path, encoding="utf-8") as file:
        model = file.read()
    end, step = end_id.to_bytes(4, "little"), 4 * sequence

    def cut(texts: pa.Array) -> pa.Array:
        known = kept_in_worker(f"word ids {hash(model)}", lambda: WordIds(model))
        out = []
        for _, run in pieces(texts):
            split = [(t or b"").split() for t in run]
            known.add(set().union(*split))
            for words in split:
                ids = b"".join(map(known.__getitem__, words)) + end
                out.append([
                    {"piece": i, "start": at // 4, "length": len(part) // 4, "ids_crc32": zlib.crc32(part)}
                    for i, at in enumerate(range(0, len(ids), step))
                    for part in [ids[at : at + step]]
                ])
        return pa.array(out, pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])))

    cut.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(cut, _PIECES)(F.col(text).cast("binary") if isinstance(text, str) else text.cast("binary"))


class OpenSequences:
    """Sequences that still take pieces, found by their free space.

    Bit ``n`` of ``free`` is set if a sequence with ``n`` free places is open,
    so the tightest fit for a piece is the lowest set bit from its length on.
    When too many are open, the fullest closes.
    """

    def __init__(self, size: int, most: int, first: int):
        self.size, self.most, self.next = size, most, first
        self.free, self.count = 0, 0
        self.by_space: dict[int, list[int]] = {}

    def _take(self, space: int) -> int:
        held = self.by_space[space]
        number = held.pop()
        if not held:
            self.free ^= 1 << space
        self.count -= 1
        return number

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and offset that a piece of ``length`` gets."""
        fits = self.free >> length
        if fits:
            space = length + (fits & -fits).bit_length() - 1
            number = self._take(space)
        else:
            space, number = self.size, self.next
            self.next += 1
        left = space - length
        if left:
            if self.count == self.most:
                self._take((self.free & -self.free).bit_length() - 1)
            self.by_space.setdefault(left, []).append(number)
            self.free |= 1 << left
            self.count += 1
        return number, self.size - space


def pack_best_fit(lengths: DataFrame, sequence: int = 4096, open_sequences: int = 16_384, task_tokens: int = TASK_TOKENS) -> DataFrame:
    """Place pieces in sequences of ``sequence`` tokens.

    ``lengths`` has a row for each piece with a ``length`` from 1 to
    ``sequence``; other columns stay, and ``sequence_id`` and ``offset`` are
    added.  Every task packs about ``task_tokens`` tokens, longest pieces
    first, with at most ``open_sequences`` sequences open at a time.  The
    input is read twice: pass a table or a checkpoint.
    """
    added = ["sequence_id", "offset"]
    rows = lengths.drop(*added)
    total = rows.agg(F.sum("length").alias("n")).first()["n"] or 0
    tasks = max(1, math.ceil(total / task_tokens))
    schema = StructType(list(rows.schema.fields)).add("sequence_id", "long").add("offset", "long")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenSequences(sequence, open_sequences, TaskContext.get().partitionId() << 40)
        for batch in batches:
            placed = [bins.place(n) for n in batch.column("length").to_pylist()]
            columns = [pa.array(c, pa.int64()) for c in (zip(*placed) if placed else ([], []))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *added])

    every = [F.col(f"`{c}`") for c in rows.columns]
    return (
        rows.repartition(tasks, F.xxhash64(*every))
        .sortWithinPartitions(F.desc("length"), *every)
        .mapInArrow(place, schema)
    )


def pack_documents(docs: DataFrame, model_path: str, text: str = "text", sequence: int = 4096) -> DataFrame:
    """Pack all ``docs`` into as few sequences as best fit finds.

    Returns a row for each piece: ``doc_id``, the fields of
    :func:`token_pieces`, ``sequence_id`` and ``offset``.  Only documents
    longer than a sequence are cut.  Repeated rows are packed each time.
    """
    cut = docs.select("doc_id", F.explode(token_pieces(text, model_path, sequence)).alias("cut")).select("doc_id", "cut.*")
    return pack_best_fit(cut_lineage(cut), sequence)
