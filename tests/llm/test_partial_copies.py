"""Passages of which other documents have only parts."""

from __future__ import annotations

import random

from linkrank.llm.suffixes import shared_passages


def test_parts_elsewhere_do_not_hide_a_passage(spark):
    # Made-up texts: two documents share 50 words, and others have 35 to 49 of them.
    pick = random.Random(8)
    fresh = lambda n: [f"w{pick.getrandbits(40)}" for _ in range(n)]
    rows, expected = [], set()
    for family in range(40):
        passage, ids = fresh(50), [100 * family + i for i in range(12)]
        for i in ids:
            size = 50 if i in (ids[0], ids[-1]) else pick.randint(35, 49)
            cut = pick.choice([0, 50 - size])
            rows.append((i, " ".join(fresh(30) + passage[cut : cut + size] + fresh(30))))
        expected |= {(ids[0], 30, 50, ids[-1]), (ids[-1], 30, 50, ids[0])}
    found = shared_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r["doc_id"], r["start"], r["n_words"], r["other_id"]) for r in found.collect()} == expected
