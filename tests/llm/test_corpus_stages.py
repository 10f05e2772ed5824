"""Stages of corpus preparation on small tables that the tests build."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from corpus_pipeline import cut_repeated_passages, drop_benchmark_leaks, keep_known_languages, keep_one_of_near_duplicates

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(pick: random.Random, count: int) -> str:
    return " ".join(f"w{pick.randrange(5000)}" for _ in range(count))


def write_docs(spark, path: str, rows: list[tuple]):
    """Documents of made-up texts, in several files."""
    rows = [(i, text, lang, "web", None if text is None else len(text)) for i, text, lang in rows]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def test_repeated_rows_are_kept_once(spark, tmp_path):
    # Made-up texts: a repeated row, copies without an id, and one id for two texts.
    pick = random.Random(6)
    a, b, c, d = (words(pick, 80) for _ in range(4))
    table = write_docs(spark, f"{tmp_path}/0", [(1, a, None), (1, a, None), (None, b, None), (None, b, None), (3, c, None), (3, d, None), (4, d, None), (None, a, None)])
    for turn, stage in enumerate((keep_one_of_near_duplicates, cut_repeated_passages), 1):
        stage(spark, table, "").write.parquet(f"{tmp_path}/{turn}")
        table = spark.read.parquet(f"{tmp_path}/{turn}")
    assert sorted((r["doc_id"] or 0, r["text"]) for r in table.collect()) == sorted([(1, a), (0, b), (3, c), (3, d)])


def test_texts_with_letters_stay_without_languages_to_learn(spark, tmp_path):
    docs = write_docs(spark, f"{tmp_path}/docs", [(1, "some text", None), (2, "12 + 3", None), (3, None, "en"), (4, "", "en"), (None, "é", None)])
    assert sorted(r["text"] for r in keep_known_languages(spark, docs, "").collect()) == ["some text", "é"]


def test_leaks_go_by_row(spark, tmp_path):
    pick = random.Random(7)
    item, clean = words(pick, 30), words(pick, 60)
    spark.createDataFrame([(1, item), (2, None), (None, clean)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = write_docs(spark, f"{tmp_path}/docs", [(None, f"{words(pick, 40)} {item}", None), (5, f"{item} more", None), (5, clean, None), (6, None, None)])
    assert sorted((r["doc_id"], r["text"]) for r in drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()) == [(5, clean), (6, None)]


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_a_stopped_run_goes_on(spark, tmp_path, monkeypatch):
    pick = random.Random(8)
    rows = [(i, words(pick, 50), "en") for i in range(8)] + [(1, "12", None), (None, None, None)]
    write_docs(spark, f"{tmp_path}/documents.parquet", rows + rows[:2])
    spark.createDataFrame([(1, rows[3][1])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    done = []

    def counted(name, stage):
        return name, lambda *given: (done.append(name), stage(*given))[1]

    def stop(*given):
        raise RuntimeError("stopped")

    stages = [counted(*stage) for stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*stages[:3], ("benchmark_leaks", stop), stages[4]])
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, str(tmp_path))
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert done == [name for name, _ in stages]
    assert sorted(r["doc_id"] for r in packed) == [0, 1, 2, 4, 5, 6, 7]
    # A finished run is not taken up again, and an empty table gives nothing.
    write_docs(spark, f"{tmp_path}/none/documents.parquet", [])
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/none/benchmark.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").collect() == []
    assert len(done) == 2 * len(stages)
