"""Groups of a weighted graph whose members link to each other more than chance
would have it.

The measure is modularity: the share of weight within groups, less the share expected
if ends were paired at random.  Groups start with one member each.  In every round, all
members look for a better group and all groups for one to merge with.  Changes that touch
different groups do not affect each other's gain, so if each group takes part only in its
best change, modularity is sure to rise.  A round also tries many moves at once, a random
half of all, and keeps them where that gains more.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.context import cut_lineage, new_run_dir
from linkrank.operators import ranking

#: Changes that raise modularity by less are left out.
LEAST_GAIN = 5e-10


def _changes(ends: DataFrame, members: DataFrame, weight: float, turn: int) -> DataFrame:
    """``(gain, name, part, target)``: each member's best move and all mergers that
    raise modularity.

    ``name`` moves from ``part`` to ``target``; where it is null, all of ``part`` does.
    A member that leaves for a group of its own gets one named for it and ``turn``.
    """
    # Weight from each member to each group that it has a link to.
    near = (
        ends.join(members.select(F.col("name").alias("other"), F.col("part").alias("target")), "other")
        .groupBy("name", "target").agg(F.sum("weight").alias("linked"))
        .join(members, "name")
    )
    totals = members.groupBy("part").agg(F.sum("degree").alias("total"))
    target_totals = totals.select(F.col("part").alias("target"), F.col("total").alias("target_total"))

    def gain(linked: Column, expected: Column) -> Column:
        return (linked / weight - expected / (2 * weight * weight)).alias("gain")

    inside = near.where("part = target").select("name", F.col("linked").alias("inside"))
    placed = cut_lineage(members.join(inside, "name", "left").join(totals, "part").select(
        "name", "part", "degree", F.coalesce("inside", F.lit(0.0)).alias("inside"), (F.col("total") - F.col("degree")).alias("rest")
    ))
    moves = (
        near.where("part != target").select("name", "target", "linked").join(placed, "name").join(target_totals, "target")
        .select(gain(F.col("linked") - F.col("inside"), F.col("degree") * (F.col("target_total") - F.col("rest"))), "name", "part", "target")
    )
    leaves = placed.where("rest > 0").select(
        gain(-F.col("inside"), -F.col("degree") * F.col("rest")), "name", "part", F.concat("name", F.lit(f"\n{turn}")).alias("target")
    )
    merges = (
        near.where("part < target").groupBy("part", "target").agg(F.sum("linked").alias("linked")).join(totals, "part").join(target_totals, "target")
        .select(gain(F.col("linked"), F.col("total") * F.col("target_total")), F.lit(None).cast("string").alias("name"), "part", "target")
    )
    best = moves.union(leaves).where(F.col("gain") > LEAST_GAIN).groupBy("name").agg(F.max(F.struct("gain", "part", "target")).alias("best"))
    return best.select("best.gain", "name", "best.part", "best.target").union(merges.where(F.col("gain") > LEAST_GAIN))


def _modularity(ends: DataFrame, members: DataFrame, weight: float) -> float:
    parts = members.select("name", "part")
    own = ends.join(parts.select(F.col("name").alias("other"), F.col("part").alias("other_part")), "other").join(parts, "name").where("part = other_part")
    totals = members.groupBy("part").agg(F.sum("degree").alias("total")).agg(F.sum(F.col("total") * F.col("total")).alias("squares"))
    return (own.agg(F.sum("weight").alias("w")).first()["w"] or 0.0) / (2 * weight) - totals.first()["squares"] / (4 * weight * weight)


def _apart(changes: DataFrame) -> DataFrame:
    """Changes that are the best one for both of their groups."""
    change = F.struct("gain", "name", "part", "target").alias("change")
    best = changes.select(F.explode(F.array("part", "target")).alias("touched"), change).groupBy("touched").agg(F.max("change").alias("change"))
    return best.groupBy("change").agg(F.count("*").alias("n")).where("n = 2").select("change.*")


def communities(links: DataFrame) -> DataFrame:
    """``(name, community)`` for every end of ``links(a, b, weight)``, a row for each
    linked pair of different names.  A community is called after its smallest name.

    No member's move to another or a new group, and no merger of two groups, would still
    raise modularity noticeably.  Rows that repeat add up, in either direction.
    """
    both = F.explode(F.array(F.struct(F.col("a").alias("name"), F.col("b").alias("other")), F.struct(F.col("b").alias("name"), F.col("a").alias("other"))))
    ends = cut_lineage(links.select(both.alias("e"), "weight").groupBy("e.name", "e.other").agg(F.sum("weight").cast("double").alias("weight")))
    ends = ends.repartition(ranking.edge_partitions(ends.count()), "other").persist(StorageLevel.MEMORY_AND_DISK)
    members = cut_lineage(ends.groupBy("name").agg(F.sum("weight").alias("degree")).withColumn("part", F.concat("name", F.lit("\n0"))))
    weight = (members.agg(F.sum("degree").alias("d")).first()["d"] or 0.0) / 2
    spark, layout = members.sparkSession, members.schema
    folder, turn = new_run_dir(spark, "communities"), 0

    def changed(changes: DataFrame, name: str) -> DataFrame:
        merged = changes.where("name IS NULL").select("part", F.col("target").alias("merged"))
        moved = changes.where("name IS NOT NULL").select("name", F.col("target").alias("moved"))
        after = members.join(merged, "part", "left").join(moved, "name", "left")
        # A checkpoint would keep what Spark has inferred about the columns, which doubles
        # with every round; a written table starts afresh.
        after.select("name", "degree", F.coalesce("moved", "merged", "part").alias("part")).write.parquet(f"{folder}/{name}-{turn}")
        return spark.read.schema(layout).parquet(f"{folder}/{name}-{turn}")

    now = _modularity(ends, members, weight) if weight else 0.0
    while weight:
        turn += 1
        changes = cut_lineage(_changes(ends, members, weight, turn))
        apart = cut_lineage(_apart(changes))
        sure = apart.agg(F.sum("gain").alias("gain"), F.count("*").alias("n")).first()
        if not sure["n"]:
            break
        many = changes.where(F.col("name").isNotNull() & (F.pmod(F.xxhash64("name", F.lit(turn)), F.lit(2)) == 0))
        if many.count() > sure["n"]:
            tried = changed(many, "many")
            reached = _modularity(ends, tried, weight)
            if reached > now + sure["gain"]:
                members, now = tried, reached
                continue
        members, now = changed(apart, "apart"), now + sure["gain"]
    ends.unpersist()
    names = members.groupBy("part").agg(F.min("name").alias("community"))
    return members.join(names, "part").select("name", "community")
