"""Packing with so few open sequences that full ones must close."""

from __future__ import annotations

import os
from collections import defaultdict
from struct import pack

import pytest

from linkrank.llm.jobs import tokenizer_path
from linkrank.llm.packing import OpenSequences, WordIds, pack_best_fit


def test_the_fullest_sequence_closes_first():
    bins = OpenSequences(10, 2, 0)
    assert [bins.place(n) for n in (9, 7, 6)] == [(0, 0), (1, 0), (2, 0)]
    # The sequence with one free place closed when the third opened.
    assert bins.place(1) == (1, 7)
    assert bins.place(4) == (2, 6)
    assert bins.place(1) == (1, 8)


def test_no_piece_is_lost_or_overlaps_when_sequences_close(spark):
    lengths = spark.range(400).selectExpr("id", "1 + id * 37 % 100 AS length")
    placed = pack_best_fit(lengths, 100, open_sequences=3).collect()
    assert sorted((r.id, r.length) for r in placed) == [(i, 1 + i * 37 % 100) for i in range(400)]
    held = defaultdict(list)
    for row in placed:
        held[row.sequence_id].append((row.offset, row.length))
    for pieces in held.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 100


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_new_words_share_texts():
    with open(tokenizer_path("word_bpe_49k.json"), encoding="utf-8") as file:
        known = WordIds(file.read())
    alone, texts = known.tokenizer, []

    class Counted:
        def encode_batch_fast(self, some, **options):
            texts.extend(some)
            return alone.encode_batch_fast(some, **options)

    known.tokenizer = Counted()

    def check(words):
        known.add({word.encode() for word in words})
        for word in words:
            ids = alone.encode(word, add_special_tokens=False).ids
            assert known[word.encode()] == pack(f"<{len(ids)}I", *ids)

    check([f"{chr(97 + i % 26)}{chr(97 + i // 26)}{end}" for i in range(500) for end in ("", "é.", "'s", "7!?")])
    assert len(texts) < 200
    # Made up: texts that hold special tokens themselves.
    check(["<|endoftext|>", "One<|endoftext|>two", "<|endoftext", "|>", "Dž", "İx", "é,"])
