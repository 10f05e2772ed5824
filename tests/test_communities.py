"""Communities are groupings that no single change improves."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import pytest
from conftest import tables_dir

from linkrank.operators.communities import communities
from linkrank.plans import graph_jobs


def modularity(links: list[tuple[str, str, int]], group: dict[str, str]) -> float:
    total = sum(w for *_, w in links)
    inside, degree = 0, defaultdict(int)
    for a, b, w in links:
        inside += w * (group[a] == group[b])
        degree[group[a]] += w
        degree[group[b]] += w
    return inside / total - sum((d / (2 * total)) ** 2 for d in degree.values())


def assert_no_change_improves(links: list[tuple[str, str, int]], group: dict[str, str]) -> None:
    now, parts = modularity(links, group), set(group.values())
    for name, target in itertools.product(group, parts | {"a new group"}):
        assert modularity(links, group | {name: target}) <= now + 1e-9, (name, target)
    for a, b in itertools.combinations(parts, 2):
        assert modularity(links, {n: b if g == a else g for n, g in group.items()}) <= now + 1e-9, (a, b)
    for part in parts:
        assert part == min(n for n, g in group.items() if g == part)


def random_links(seed: int) -> list[tuple[str, str, int]]:
    """Three loose groups, a name that all link to, and rows that repeat in both directions."""
    pick = random.Random(seed)
    links = []
    for _ in range(90):
        a, b = pick.sample(range(24), 2)
        if a % 3 == b % 3 or pick.random() < 0.3:
            links.append((f"h{a:02}", f"h{b:02}", pick.randint(1, 9)))
    return links + [("hub", f"h{i:02}", 5) for i in range(24)] + [(b, a, w) for a, b, w in links[:5]]


@pytest.mark.parametrize("seed", range(3))
def test_no_change_improves_random_graphs(spark, seed):
    links = random_links(seed)
    found = communities(spark.createDataFrame(links, "a string, b string, weight long")).collect()
    group = {r.name: r.community for r in found}
    assert len(found) == len(group) == len({n for a, b, _ in links for n in (a, b)})
    assert_no_change_improves(links, group)


def test_two_cliques_and_no_links(spark):
    cliques = [(a, b, 1) for names in ("abcd", "wxyz") for a, b in itertools.combinations(names, 2)] + [("d", "w", 1)]
    table = spark.createDataFrame(cliques, "a string, b string, weight long")
    assert {tuple(r) for r in communities(table).collect()} == {(n, "a") for n in "abcd"} | {(n, "w") for n in "wxyz"}
    assert communities(table.limit(0)).count() == 0


def test_every_host_has_a_community(spark):
    folder = tables_dir("sf0.001")
    found = {r.host: r.community for r in graph_jobs.host_communities(spark, folder).collect()}
    matrix = graph_jobs.host_link_matrix(spark, folder).where("src_host != dst_host").collect()
    assert_no_change_improves([tuple(r) for r in matrix], {h: g for h, g in found.items() if any(h in r[:2] for r in matrix)})
    assert found.keys() == {r.host for r in graph_jobs.host_link_summary(spark, folder).collect()}
