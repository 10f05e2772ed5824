"""Jobs on made-up links of which most lead to one URL, and run folders."""

from __future__ import annotations

import pytest

from linkrank.context import RunFolder, current_table, new_run_dir
from linkrank.operators.graph import encode_edges

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10000",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_links_to_a_popular_url_are_split_over_tasks(spark):
    before = {name: spark.conf.get(name) for name in SETTINGS}
    try:
        for name, value in SETTINGS.items():
            spark.conf.set(name, value)
        links = spark.range(0, 40_000, 1, 8).selectExpr(
            "id AS doc_id", "concat('http://a.test/', id % 5000) AS src_url",
            "concat('http://a.test/', if(id % 10 = 0, id % 5000, 7)) AS dst_url",
        )
        urls = spark.range(5000).selectExpr("id + 10 AS id", "concat('http://a.test/', id) AS url")
        edges = encode_edges(links, urls.union(urls.selectExpr("id + 9000", "url")))
        rows = edges.collect()
        assert len(rows) == 40_000
        assert all(r.src == r.doc_id % 5000 + 10 and r.dst == (r.doc_id % 5000 if r.doc_id % 10 == 0 else 7) + 10 for r in rows)
        assert "skew=true" in edges._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_readers_get_the_newest_complete_table(spark):
    with pytest.raises(LookupError):
        current_table(spark, "made_up_job", "numbers")
    for n in (3, 5):
        spark.range(n).write.parquet(f"{new_run_dir(spark, 'made_up_job')}/numbers")
    assert current_table(spark, "made_up_job", "numbers").count() == 5


def test_a_run_folder_serves_one_set_of_inputs(spark):
    path = new_run_dir(spark, "made_up_job")
    RunFolder(spark, path, "tables", "a.test").write("numbers", spark.range(3))
    assert RunFolder(spark, path, "tables", "a.test").read("numbers").count() == 3
    with pytest.raises(ValueError):
        RunFolder(spark, path, "tables", "b.test")
