"""Corpus operators against brute force on small tables that the tests build."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkrank.llm.chat import speaker_perspectives
from linkrank.llm.contamination import contained_items
from linkrank.llm.language import language_samples, predicted_language
from linkrank.llm.near_duplicates import bag_minhash, near_duplicate_classes
from linkrank.llm.packing import pack_documents
from linkrank.llm.quality import fit_quality, quality_score
from linkrank.llm.repeats import remove_repeated_passages
from linkrank.llm.suffixes import shared_passages
from linkrank.llm.token_counts import token_count
from linkrank.llm.topk import integer_components, top_inner_products
from linkrank.llm.words import mix

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
SCHEMA = "doc_id long, text string, lang string, n_words long, spans string, hash string"


def made_up_texts() -> list[str | None]:
    """Made-up texts with copies, near copies, shared passages and odd rows."""
    pick = random.Random(5)
    words = ["".join(pick.choice("abdeghinorst") for _ in range(pick.randint(1, 8))) for _ in range(900)]
    plain = [" ".join(pick.choices(words, k=pick.randint(60, 300))) for _ in range(40)]
    passage = " ".join(pick.choices(words, k=70))
    near = plain[0].split()
    near[30] = "changed"
    return [
        *plain, plain[0], plain[0], " ".join(near), plain[1] + " " + passage, passage + "\n" + plain[2],
        "so  " * 200, None, "", "   \n", "one two", "one two", "x" * 5000, "a\tb　c\x85 ünï 日本語 <|endoftext|> ",
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "xx", 7, "clash", "clash") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())


def covered(texts: dict[int, list[bytes]], size: int, elsewhere: bool = False) -> dict[int, set[int]]:
    """Words of each text under a window that also starts at another place, or
    in another text."""
    seen = defaultdict(list)
    for i, words in texts.items():
        for j in range(len(words) - size + 1):
            seen[tuple(words[j : j + size])].append((i, j))
    out = {i: set() for i in texts}
    for places in seen.values():
        if len(places) > 1 and not (elsewhere and len({i for i, _ in places}) == 1):
            for i, j in places:
                out[i].update(range(j, j + size))
    return out


def test_repeated_passages_are_cut_exactly(docs, no_docs):
    texts = {i: split(t) for i, t in enumerate(made_up_texts())}
    gone = covered(texts, 35)
    rows = remove_repeated_passages(docs).collect()
    assert len(rows) == len(texts) and rows[0]["hash"] == "clash"
    for row in rows:
        words = texts[row["doc_id"]]
        kept = b" ".join(w for j, w in enumerate(words) if j not in gone[row["doc_id"]]).decode()
        assert (row["cut"]["kept"], row["cut"]["n_words"]) == (kept, len(words))
        assert row["cut"]["n_removed"] == len(gone[row["doc_id"]])
    assert remove_repeated_passages(no_docs).count() == 0


def test_shared_passages_cover_what_documents_share(docs, no_docs):
    texts = {i: split(t) for i, t in enumerate(made_up_texts())}
    found = defaultdict(set)
    for row in shared_passages(docs).collect():
        found[row["doc_id"]].update(range(row["start"], row["start"] + row["n_words"]))
    long, short = covered(texts, 50, True), covered(texts, 35, True)
    assert sum(map(len, long.values())) > 500
    for i in texts:
        assert long[i] <= found[i] <= short[i]
    assert shared_passages(no_docs).count() == 0


def test_near_duplicates_match_exact_bag_similarity(docs, no_docs):
    bags = {}
    for i, text in enumerate(made_up_texts()):
        if words := split(text):
            bags[i] = Counter(tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4)))
    expected = {i: i for i in range(len(made_up_texts()))}
    for b in sorted(bags):
        for a in sorted(bags):
            shared = sum((bags[a] & bags[b]).values())
            if a < b and shared >= 0.8 * sum((bags[a] | bags[b]).values()):
                expected[b] = expected[a]
                break
    assert {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(docs).collect()} == expected
    assert near_duplicate_classes(no_docs).count() == 0


def test_signatures_estimate_weighted_similarity():
    random_ = np.random.default_rng(3)
    a = random_.integers(0, 20, 400)
    b = np.where(random_.random(400) < 0.3, random_.integers(0, 20, 400), a)
    shingle = np.tile(mix(np.arange(400, dtype=np.uint64)), 2)
    text, count = np.repeat([0, 1], 400), np.concatenate([a, b])
    some = count > 0
    signature = bag_minhash(text[some], shingle[some], count[some], 2, registers=4096)
    exact = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert abs((signature[0] == signature[1]).mean() - exact) < 0.03


def test_contained_items_match_shingle_sets(spark, docs, no_docs):
    texts = made_up_texts()
    cuts = [" ".join(texts[i].split()[10 : 10 + n]) for i, n in ((3, 14), (4, 30), (5, 50), (0, 6))]
    mixed = cuts[1].upper().replace(" ", ", ")
    items = [*enumerate([*cuts, mixed, cuts[2] + " other words that are nowhere else at all here or there", None, "", "two words"]), (None, cuts[0])]
    table = spark.createDataFrame(items, "item_id long, text string")

    def shingles(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(words[j : j + 5]) for j in range(len(words) - 4)}

    expected = {
        (d, i) for d, t in enumerate(texts) for i, x in items
        if i is not None and (own := shingles(x)) and len(own & shingles(t)) >= 0.8 * len(own)
    }
    assert len(expected) > 5
    assert {(r["doc_id"], r["item_id"]) for r in contained_items(docs, table).collect()} == expected
    assert contained_items(no_docs, table).count() == contained_items(docs, table.limit(0)).count() == 0


@needs_tokenizers
def test_token_counts_equal_the_library(docs):
    from sentencepiece import SentencePieceProcessor

    path = f"{TOKENIZERS}/piece_bpe_32k.model"
    library = SentencePieceProcessor(model_file=path)
    for row in docs.select("text", token_count("text", path).alias("n")).collect():
        assert row["n"] == len(library.encode(row["text"] or ""))


@needs_tokenizers
def test_packing_places_every_token_once(docs, no_docs):
    from tokenizers import Tokenizer

    path = f"{TOKENIZERS}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    rows = pack_documents(docs, path, sequence=256).collect()
    ids = {i: [*library.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(made_up_texts())}
    assert sum(r["length"] for r in rows) == sum(map(len, ids.values()))
    places = defaultdict(list)
    for r in rows:
        part = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert len(part) == r["length"] and r["start"] == 256 * r["piece"]
        assert r["ids_crc32"] == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in part))
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for own in places.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 256
    free: list[int] = []  # of sequences packed by unbounded first fit, longest pieces first
    for length in sorted((r["length"] for r in rows), reverse=True):
        at = next((i for i, space in enumerate(free) if space >= length), len(free))
        free[at : at + 1] = [(free[at] if at < len(free) else 256) - length]
    assert len(places) <= len(free)
    assert pack_documents(no_docs, path).count() == 0


def test_top_inner_products_are_exact(spark):
    random_ = np.random.default_rng(2)
    vectors = [(i, [float(x) for x in random_.normal(0, 0.2, 6)]) for i in range(300)]
    vectors += [(300, vectors[0][1]), (301, vectors[0][1]), (302, None), (303, [float("nan")] * 6), (304, [None] * 6), (305, [float("inf")] * 6)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    table = table.select("vec_id", integer_components("embedding").alias("components"))
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors[:302]}
    expected = []
    for q in range(0, 302, 50):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    found = top_inner_products(table.where("vec_id % 50 = 0"), table.union(table.limit(3)), 5)
    assert sorted(map(tuple, found.collect())) == expected
    assert top_inner_products(table.limit(0), table).count() == 0


def test_perspectives_mask_the_speaker_and_restore_the_text(spark):
    # A made-up dialogue of three speakers.
    turns = [(1, 0, "system", "Be brief."), (1, 1, "ann", r"a <| b <\| c"), (1, 2, "bob", "hi"), (1, 2, "bob", "hi"), (1, 70, "ann", "later"),
             (1, None, None, None), (None, 1, "ann", "lost"), (2, 0, "system", "alone")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = {(r["speaker"], r["part"]): r for r in speaker_perspectives(table).collect()}
    assert {s for s, _ in rows} == {"ann", "bob", "unknown"} and len(rows) == 9
    row = rows["ann", 0]
    (span,) = row["mask"]
    said = row["text"][span["start"] : span["start"] + span["length"]].removesuffix("<|end|>\n")
    assert re.sub(r"<(\\*)\\\|", r"<\1|", said) == turns[1][3]
    assert "<|user bob|>\nhi<|end|>\n" in row["text"] and row["text"].startswith("<|system|>\n") and row["turns"] == 3
    assert speaker_perspectives(table.limit(0)).count() == 0


def test_models_learn_from_samples(spark, no_docs):
    # Made-up texts: two languages with their own letters, and shouting as low quality.
    pick = random.Random(1)
    text = lambda letters: " ".join("".join(pick.choices(letters, k=4)) for _ in range(60))
    rows = [(i, text("aeionrst") if i % 2 else text("äöüuklmp"), "ab"[i % 2], i % 3 and 1) for i in range(150)]
    table = spark.createDataFrame([(i, t if q else t.upper() + "!!", g, q) for i, t, g, q in rows], "doc_id long, text string, lang string, quality int")
    odd = spark.createDataFrame([(900, None, None, None), (901, "", "a", 1), (902, "12 .", None, 0)], table.schema)
    found = table.union(odd).select("*", predicted_language("text", language_samples(table.where("doc_id < 100"))).alias("p"))
    for row in found.where("doc_id >= 100").collect():
        assert row["p"]["lang"] == (row["lang"] if row["doc_id"] < 900 else "und") and 0 <= row["p"]["score"] <= 1
    model = fit_quality(table.where("doc_id < 100"), table.select("doc_id", "quality"))
    scored = table.union(odd).withColumn("score", quality_score("text", model)).where("doc_id >= 100").collect()
    assert np.mean([(r["score"] >= 0.5) == r["quality"] for r in scored if r["doc_id"] < 900]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in scored)
    assert language_samples(no_docs) == {}
    assert no_docs.select(predicted_language("text", {}), quality_score("text", fit_quality(no_docs, table.limit(0)))).count() == 0
