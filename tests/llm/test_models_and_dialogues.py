"""Languages of many letters, learned quality, and long dialogues."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from linkrank.llm.chat import speaker_perspectives
from linkrank.llm.language import CrossParser, Transitions, _normal, suffix_automaton
from linkrank.llm.quality import CHUNK_BYTES, features, fit_quality, quality_score


def fewest_phrases(text: str, sample: str) -> int:
    """Phrases of a text, each the longest match in the sample."""
    count = at = 0
    while at < len(text):
        size = 1
        while at + size <= len(text) and text[at : at + size] in sample:
            size += 1
        count += 1 if size > 1 else 2
        at += max(1, size - 1)
    return count


def test_phrases_equal_brute_force():
    # Made-up samples and texts.
    pick = random.Random(1)
    samples = {name: "".join(pick.choices(letters, k=300)) for name, letters in (("a", "abc "), ("b", "cdé "), ("c", "世界a "))}
    parser = CrossParser(samples)
    texts = ["".join(pick.choices("abcdé世x ", k=pick.randint(1, 60))) for _ in range(80)]
    normal = [_normal(t) for t in texts]
    found = parser.phrases(normal)
    for line, points in zip(found, normal):
        text = "".join(map(chr, points))
        for n, language in zip(line, parser.languages):
            sample = "".join(map(chr, _normal(samples[language])))
            # A letter that the sample lacks ends the phrase before it as well.
            assert abs(int(n) - fewest_phrases(text, sample)) <= 1


def test_transitions_hold_every_step():
    steps = suffix_automaton([5, 1, 5, 5, 900_000, 1, 5])
    table = Transitions(steps)
    for state, known in enumerate(steps):
        for symbol in (1, 2, 5, 900_000):
            assert table.after(np.array([state]), np.array([symbol]))[0] == known.get(symbol, 0)


def test_languages_with_a_thousand_letters():
    pick = random.Random(3)
    letters = {"a": [chr(0x4E00 + i) for i in range(800)], "b": [chr(0x4E00 + 600 + i) for i in range(800)], "c": list("abcdefgh"), "d": list("efghijkl")}
    text = lambda name, size: "".join(pick.choice(letters[name]) if pick.random() < 0.85 else " " for _ in range(size))
    parser = CrossParser({name: text(name, 12_000) for name in letters})
    names = [name for name in letters for _ in range(25)]
    assert [found for found, _ in parser.predict(pa.array([text(name, 120) for name in names]))] == names


def test_long_texts_are_scored_in_parts(spark):
    # Made-up labels: texts of the first kind of words are good.
    pick = random.Random(2)
    text = lambda good, size: " ".join(f"{'good' if good else 'poor'}{pick.randrange(50)}" for _ in range(size))
    rows = [(i, text(i % 2, 30), i % 2) for i in range(80)]
    long = [(100 + i, text(i, CHUNK_BYTES // 3), i) for i in (0, 1)]
    table = spark.createDataFrame(rows + long, "doc_id long, text string, quality int")
    model = fit_quality(table.where("doc_id < 60"), table.select("doc_id", "quality"))
    weights, constant = model
    for row in table.where("doc_id >= 60").withColumn("score", quality_score("text", model)).collect():
        ids, _ = features([row["text"].encode()])
        assert abs(row["score"] - 1 / (1 + np.exp(-weights[ids].mean() - constant))) < 1e-3
        assert (row["score"] >= 0.5) == row["quality"]


def test_every_part_of_a_dialogue_has_the_opening_context(spark):
    # A made-up dialogue of 200 turns.
    turns = [(1, 0, "system", "Be brief."), (1, 1, "system", "Be kind.")] + [(1, i, "ann" if i % 2 else "bob", f"turn {i}") for i in range(2, 200)]
    turns += [(1, 70, "system", "Be quick."), (1, 150, "eve", "only here"), (2, 5, "ann", "no context"), (2, 80, "ann", "still none")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = speaker_perspectives(table).collect()
    assert len(found) == 3 * 4 + 2
    opening = "<|system|>\nBe brief.<|end|>\n<|system|>\nBe kind.<|end|>\n"
    for row in found:
        assert row["text"].startswith(opening) == (row["conv_id"] == 1) and row["text"].count("Be brief.") == (row["conv_id"] == 1)
        said = "".join(row["text"][m["start"] : m["start"] + m["length"]] for m in row["mask"])
        own = [t for c, n, r, t in turns if c == row["conv_id"] and r == row["speaker"] and n // 64 == row["part"]]
        assert said == "".join(f"{t}<|end|>\n" for t in own)
    assert {(r["speaker"], r["part"]) for r in speaker_perspectives(table, silent=False).where("conv_id = 1 and speaker = 'eve'").collect()} == {("eve", 2)}
