"""Fill-in-the-middle examples against a plain version, and their round trip."""

from __future__ import annotations

import hashlib
import re

import pytest

from linkrank.llm.infilling import infilling_examples, restored_text

# Made-up texts: odd line ends, marks, signs that mean something in patterns, long texts.
TEXTS = [
    "one\ntwo\nthree", "a\n\n\nb\n", "\n", "", None, "no line end", "x <P> y\nz", "<S>\n", "<M", "\r\n$1 \\2 .*\n😀 é\n<P\n>",
    "line\n" * 70_000, "w" * 3_000_000 + "\nend", "a\n" * 9, "a\n" * 9,
]


def expected(key: int | None, text: str | None, seed: int, percent: int, suffix_first: int) -> tuple:
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    a, b, chance, order = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or chance % 100 >= percent:
        return len(lines), "plain", None, None, text
    low, high = sorted((a % (len(lines) + 1), b % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:low]), "".join(lines[low:high]), "".join(lines[high:])
    if order % 100 < suffix_first:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("seed, percent, suffix_first", [(7, 100, 50), (1, 60, 0), (2, 100, 100)])
def test_examples_equal_a_plain_version(spark, seed, percent, suffix_first):
    rows = [(i if i % 5 else None, text, "clash", i) for i, text in enumerate(TEXTS * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _text string, n long")
    made = infilling_examples(docs, seed=seed, percent=percent, suffix_first=suffix_first)
    assert made.columns == [*docs.columns, "example"]
    found = made.withColumn("restored", restored_text("example.output", "example.form")).collect()
    assert len(found) == len(rows)
    for row in found:
        assert tuple(row["example"]) == expected(row["doc_id"], row["text"], seed, percent, suffix_first)
        assert row["restored"] == (row["text"] or "") and row["_text"] == "clash"


def test_no_texts_give_no_examples(spark):
    assert infilling_examples(spark.createDataFrame([], "doc_id long, text string")).collect() == []
