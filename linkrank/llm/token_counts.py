"""Counting the tokens of texts under a byte-pair vocabulary.

A count needs no token ids: every merge of two neighbours leaves one symbol
less, so the count is the number of first symbols minus the number of merges.
"""

from __future__ import annotations

import re
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from linkrank.context import bound_batches
from linkrank.llm.words import kept_in_worker

CACHED_UNITS = 800_000
CACHED_LENGTH = 64

#: What stands for a space in the pieces of the vocabulary.
SPACE = "▁"


class UnitCounts(dict):
    """Number of tokens of each unit of text, counted when first asked for.

    ``ranks`` has the place of each piece in the order of merging.  A
    character that is no piece of its own counts as its UTF-8 bytes.
    """

    def __init__(self, ranks: dict[str, int]):
        self.ranks = ranks
        self.alphabet = frozenset(p for p in ranks if len(p) == 1)

    def __missing__(self, unit: str) -> int:
        count = self.count(unit)
        if len(unit) <= CACHED_LENGTH:
            self[unit] = count
        return count

    def count(self, unit: str) -> int:
        rank_of, size = self.ranks.get, len(unit)
        total = size if self.alphabet.issuperset(unit) else sum(1 if c in self.alphabet else len(c.encode()) for c in unit)
        # A linked list of symbols: the one at i ends where the next one starts.
        end, before = list(range(1, size + 1)), list(range(-1, size))
        # Heap entries are a pair's rank, start and end in one number, so the
        # leftmost of equal ranks comes first.
        shift = size.bit_length()
        low = (1 << shift) - 1
        heap = []
        for i in range(size - 1):
            if (rank := rank_of(unit[i : i + 2])) is not None:
                heap.append((rank << shift | i) << shift | i + 2)
        heapify(heap)
        while heap:
            entry = heappop(heap)
            left, stop = entry >> shift & low, entry & low
            middle = end[left]
            if not middle or middle >= stop or end[middle] != stop:
                continue  # one of the two has merged with another neighbour since
            end[left], end[middle] = stop, 0
            total -= 1
            if stop < size:
                before[stop] = left
                if (rank := rank_of(unit[left : end[stop]])) is not None:
                    heappush(heap, (rank << shift | left) << shift | end[stop])
            if left and (rank := rank_of(unit[before[left] : stop])) is not None:
                heappush(heap, (rank << shift | before[left]) << shift | stop)
        return total

    def of_text(self, text: str) -> int:
        """Tokens of a whole text.  Pieces hold spaces only at their start and
        no line feeds, so no merge crosses the units cut here."""
        if not text:
            return 0
        if SPACE in text or "  " in text or text[0] == " ":
            units = re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + text.replace(" ", SPACE))
        else:
            units = (SPACE + text).replace(" ", " " + SPACE).replace("\n", "\n ").split(" ")
        if len(self) > CACHED_UNITS:
            self.clear()
        return sum(map(self.__getitem__, units))


def merge_ranks(model: bytes) -> dict[str, int]:
    """The order of merging of a SentencePiece byte-pair model with byte fallback."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)
    ranks = {
        pieces.id_to_piece(i): round(-pieces.get_score(i))
        for i in range(pieces.get_piece_size())
        if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i) or pieces.is_unused(i))
    }
    if any("\n" in p or SPACE in p.lstrip(SPACE) for p in ranks):
        raise ValueError("the vocabulary has pieces that go beyond a word or line")
    return ranks


def token_count(text: str | Column, model_path: str) -> Column:
    """Number of tokens of each whole text; a null text has none.

    ``model_path`` is a SentencePiece byte-pair model that the driver can read;
    it travels to the executors with the job.  No begin or end tokens count,
    and strings that look like special tokens are ordinary text.
    """
    bound_batches()
    with open(model_path, "rb") as file:
        model = file.read()

    def count(texts: pa.Array) -> pa.Array:
        counts = kept_in_worker(f"token counts {hash(model)}", lambda: UnitCounts(merge_ranks(model)))
        return pa.array([counts.of_text(t.as_py() or "") for t in texts], pa.int64())

    count.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(count, LongType()).asNondeterministic()(text)
