"""Families of edited copies, which are alike only through their sources."""

from __future__ import annotations

import random

from linkrank.llm.near_duplicates import near_duplicate_classes


def test_edited_copies_are_one_class_with_their_sources(spark):
    # Made-up texts: a source, a second source edited from it, and copies of both.
    pick = random.Random(4)
    words = [f"w{i}" for i in range(2000)]

    def edited(text: list[str]) -> list[str]:
        out = list(text)
        for i in pick.sample(range(5, 395, 6), 6):
            out[i] = f"e{pick.random()}"
        return out

    source = pick.choices(words, k=400)
    second = edited(source)
    family = [edited(source) for _ in range(300)] + [source, second] + [edited(second) for _ in range(150)]
    others = [pick.choices(words, k=400) for _ in range(20)]
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(family + others)], "doc_id long, text string")
    found = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(table).collect()}
    assert found == {i: 0 if i < len(family) else i for i in range(len(family + others))}
