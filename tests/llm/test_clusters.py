"""Clusters of vectors against plain k-means in whole numbers."""

from __future__ import annotations

import hashlib
import random

import pytest

from linkrank.llm.clusters import LARGEST, cluster_vectors

SCHEMA = "vec_id long, components array<long>, cluster string, n string"


def plain_k_means(rows: list[tuple[int, list[int]]], k: int, rounds: int, seed: int) -> dict[int, tuple]:
    order = sorted(rows, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [list(v) for _, v in order[:k]]

    def nearest(v: list[int]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        members: dict[int, list] = {}
        for _, v in rows:
            members.setdefault(nearest(v)[1], []).append(v)
        for i, vectors in members.items():
            centroids[i] = [sum(column) // len(vectors) for column in zip(*vectors)]
    last = {i: nearest(v) for i, v in rows}
    total = sum(nearest(v)[0] for _, v in rows)
    by_cluster = {c: sum(d for d, own in (nearest(v) for _, v in rows) if own == c) for _, c in last.values()}
    return {i: (c, d, by_cluster[c], total, centroids[c]) for i, (d, c) in last.items()}


@pytest.mark.parametrize("k, rounds", [(7, 4), (1, 1), (5, 0), (500, 2)])
def test_clusters_equal_plain_k_means(spark, k, rounds):
    pick = random.Random(k)
    rows = [(i, [pick.randint(-40, 40) + 90 * (i % 3) for _ in range(6)]) for i in range(150)]
    rows += [(200 + i, [5] * 6) for i in range(60)] + [(300, [LARGEST] * 6), (301, [-LARGEST] * 6)]
    odd = [(400, None), (401, [1, None, 1, 1, 1, 1]), (402, [1] * 5), (403, [])]
    table = spark.createDataFrame([(i, v, "clash", "clash") for i, v in rows + odd], SCHEMA).repartition(5)
    found = {r[0]: tuple(r)[1:] for r in cluster_vectors(table, 6, k, rounds, seed=3).collect()}
    assert found == plain_k_means(rows, k, rounds, 3)


def test_no_vectors_give_no_clusters(spark):
    assert cluster_vectors(spark.createDataFrame([(1, None, "", "")], SCHEMA)).collect() == []


def test_too_large_components_are_refused(spark):
    with pytest.raises(Exception, match="must lie within"):
        cluster_vectors(spark.createDataFrame([(1, [LARGEST + 1] * 6, "", "")], SCHEMA), 6).collect()
