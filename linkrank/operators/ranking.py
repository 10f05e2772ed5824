"""Link-based ranking: damped link rank and simultaneous (unnormalised) HITS.

Both algorithms are loops of joins and groupings over a cached edge table:

* the edge table is hash-partitioned once by ``src`` (and, for HITS, a second
  copy by ``dst``) into partitions of a million edges at most, so each iteration moves only per-vertex partial sums, never the edges;
* ``groupBy(...).sum`` aggregates partially before the shuffle, which also
  tames heavily linked vertices;
* every iteration's state is cut with a reliable checkpoint, so plans stay
  short and a lost executor costs one iteration, not the whole run.

HITS scores are walk counts that quickly pass what a double or a decimal holds.
They are added exactly, in parts of nine decimal digits, with as many parts as
the largest degree can need.  So the result depends neither on partitioning
nor on the order of summation, at every size.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from linkrank.context import cut_lineage
from linkrank.operators.graph import edges_only, vertex_degrees

PART_DIGITS = 9

# Edges per partition of the cached edge copies.
EDGES_PER_PARTITION = 1_000_000


def edge_partitions(edges: int) -> int:
    """Partitions for ``edges`` cached edges: no fewer than a shuffle has, because
    Spark would shuffle a table of fewer partitions again in every join."""
    shuffled = int(SparkSession.active().conf.get("spark.sql.shuffle.partitions"))
    return max(shuffled, -(-edges // EDGES_PER_PARTITION))


def partitioned_edges(link_edges: DataFrame, key: str, partitions: int) -> DataFrame:
    """Edges hash-partitioned by ``key`` and cached for reuse across iterations.

    A lost cached partition is rebuilt from the scan and one shuffle, so the
    cache needs no checkpoint; ``unpersist`` it when the loop ends.
    """
    return edges_only(link_edges).repartition(partitions, key).persist(StorageLevel.MEMORY_AND_DISK)


def hot_targets(degrees: DataFrame, per_partition: int = EDGES_PER_PARTITION) -> DataFrame:
    """``(id, salts)``: vertices whose in-edges alone would overfill a
    partition, and over how many salts to spread them.  There are fewer of them
    than partitions, so the table is small enough to broadcast."""
    return degrees.filter(F.col("in_degree") > per_partition).select(
        "id", F.ceil(F.col("in_degree") / per_partition).cast("int").alias("salts")
    )


def salted_edges_by_dst(link_edges: DataFrame, hot: DataFrame) -> DataFrame:
    """``(src, dst, salt)``: edges into a hot vertex are spread over its salts
    by a hash of their source, and other edges have salt 0.  A home page linked
    from a third of the crawl then fills many tasks instead of one."""
    marked = edges_only(link_edges).join(F.broadcast(hot.withColumnRenamed("id", "dst")), "dst", "left")
    salt = F.coalesce(F.pmod(F.xxhash64("src"), F.col("salts")), F.lit(0)).cast("int")
    return marked.select("src", "dst", salt.alias("salt"))


# --------------------------------------------------------------------------- link rank


def link_rank_step(state: DataFrame, edges_by_src: DataFrame, n: int, damping: float) -> DataFrame:
    """One damped update of ``state(id, out_degree, in_degree, rank)``.

    ``rank'(v) = (1-d)/N + d*m/N + d * sum over u->v of rank(u)/out_degree(u)``
    where ``m`` is the rank held by dangling vertices.  ``m`` is a scalar
    subquery of the same plan, so a step is a single query.
    """
    mass = state.filter(F.col("out_degree") == 0).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
    shares = state.filter(F.col("out_degree") > 0).select(
        F.col("id").alias("src"), (F.col("rank") / F.col("out_degree")).alias("share")
    )
    incoming = (
        edges_by_src.join(shares, "src")
        .groupBy("dst")
        .agg(F.sum("share").alias("incoming"))
        .withColumnRenamed("dst", "id")
    )
    base = F.lit((1.0 - damping) / n) + F.lit(damping / n) * mass
    return state.join(incoming, "id", "left").select(
        "id",
        "out_degree",
        "in_degree",
        (base + F.lit(damping) * F.coalesce(F.col("incoming"), F.lit(0.0))).alias("rank"),
    )


def link_rank(
    link_edges: DataFrame,
    iterations: int = 10,
    damping: float = 0.85,
    n: int | None = None,
    initial: DataFrame | None = None,
    drop_isolated: bool = False,
    first_iteration: int = 1,
    store: Callable[[int, DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """link rank over the saved-graph layout; returns ``(id, rank)``.

    ``n`` defaults to the vertex count.  ``initial(id, rank)`` resumes from
    saved ranks (missing or NULL ranks start at ``1/n``).  With
    ``drop_isolated`` a vertex with no edge in or out leaves the state after
    the first iteration, which reproduces ranks of pipelines that only carry
    vertices forward when they send or receive rank.
    ``first_iteration`` numbers the iterations of a resumed run.
    ``store(k, state)`` replaces the checkpoint: it must write the state
    somewhere reliable and return it read back (a snapshot table serves both
    as output and as the lineage cut).
    """
    degrees = cut_lineage(vertex_degrees(link_edges))
    totals = degrees.agg(F.count(F.lit(1)), F.sum("out_degree")).collect()[0]
    count = n if n is not None else int(totals[0])
    if count == 0:
        return degrees.select("id", F.lit(0.0).alias("rank"))
    start = F.lit(1.0 / count)
    if initial is None:
        state = degrees.withColumn("rank", start)
    else:
        saved = initial.select("id", F.col("rank").alias("_saved"))
        state = degrees.join(saved, "id", "left").select(
            "id", "out_degree", "in_degree", F.coalesce(F.col("_saved"), start).alias("rank")
        )
    edges = partitioned_edges(link_edges, "src", edge_partitions(int(totals[1] or 0)))
    try:
        for k in range(first_iteration, first_iteration + iterations):
            nxt = link_rank_step(state, edges, count, damping)
            if drop_isolated and k == 1:
                nxt = nxt.filter((F.col("out_degree") > 0) | (F.col("in_degree") > 0))
            state = cut_lineage(nxt) if store is None else store(k, nxt)
    finally:
        edges.unpersist()
    return state.select("id", "rank")


# --------------------------------------------------------------------------- HITS


@dataclass(frozen=True)
class Digits:
    """How many parts of nine decimal digits hold a score, before and after
    the point.  The sum of a part fits a long for nine billion edges of one
    vertex; beyond that Spark reports an overflow."""

    whole: int
    fraction: int = 2

    @classmethod
    def for_sums(cls, largest: float, degree: int, rounds: int = 1, fraction: int = 2) -> Digits:
        """Enough for ``rounds`` rounds that each add up to ``degree`` scores,
        the first of them at most ``largest``."""
        exponent = math.log10(max(largest, 1)) + rounds * math.log10(max(degree, 1))
        return cls(int(exponent / PART_DIGITS + 1e-9) + 1, fraction)

    @property
    def names(self) -> list[str]:
        return [f"part_{i}" for i in range(self.whole + self.fraction)]


def _split_score(scores: DataFrame, name: str, digits: Digits) -> list[Column]:
    """The parts of a score that is a number or decimal text, highest first."""
    text = F.col(name).cast("string")
    if isinstance(scores.schema[name].dataType, (DoubleType, FloatType)):
        text = F.when(F.col(name).isNotNull(), F.format_string("%.18f", name))
    whole = F.lpad(F.split_part(text, F.lit("."), F.lit(1)), digits.whole * PART_DIGITS, "0")
    fraction = F.rpad(F.split_part(text, F.lit("."), F.lit(2)), digits.fraction * PART_DIGITS, "0")
    both = F.concat(whole, fraction)
    return [F.substring(both, 1 + i * PART_DIGITS, PART_DIGITS).cast("long").alias(n) for i, n in enumerate(digits.names)]


def _summed_score(joined: DataFrame, key: str, name: str, digits: Digits) -> DataFrame:
    """``(id, name)``: exact sums of split scores by ``key``, as decimal text."""
    summed = joined.groupBy(F.col(key).alias("id")).agg(*(F.sum(n).alias(n) for n in digits.names))
    carry, parts = "0L", []
    for part in reversed(digits.names):
        total = f"(coalesce({part}, 0L) + {carry})"
        parts.append(f"lpad({total} % {10**PART_DIGITS}L, {PART_DIGITS}, '0')")
        carry = f"({total} div {10**PART_DIGITS}L)"
    parts.reverse()
    if digits.fraction:
        parts.insert(digits.whole, "'.'")
    text = F.expr(f"concat({', '.join(parts)})")
    return summed.select("id", F.regexp_replace(text, "^0+(?=[0-9])", "").alias(name))


def authority_step(hubs: DataFrame, edges: DataFrame, digits: Digits) -> DataFrame:
    """``(id, authority)``: sum of the hub scores of each vertex's in-neighbours.

    Only vertices with at least one in-edge get a row; a missing hub is 0.
    """
    hub = hubs.select(F.col("id").alias("src"), *_split_score(hubs, "hub", digits))
    return _summed_score(edges.select("src", "dst").join(hub, "src", "left"), "dst", "authority", digits)


def hub_step(authorities: DataFrame, salted_edges: DataFrame, hot: DataFrame, digits: Digits) -> DataFrame:
    """``(id, hub)``: sum of the authority scores of each vertex's out-neighbours.

    Only vertices with at least one out-edge get a row; a missing authority is
    0.  The edges come from :func:`salted_edges_by_dst`, and the score of each
    ``hot`` vertex is copied to each of its salts.
    """
    authority = authorities.select(F.col("id").alias("dst"), *_split_score(authorities, "authority", digits))
    salts = F.sequence(F.lit(0), F.coalesce(F.col("salts"), F.lit(1)) - 1)
    copied = authority.join(F.broadcast(hot.withColumnRenamed("id", "dst")), "dst", "left").select(
        "dst", *digits.names, F.explode(salts).alias("salt")
    )
    return _summed_score(salted_edges.join(copied, ["dst", "salt"], "left"), "src", "hub", digits)


def _normalised(state: DataFrame) -> DataFrame:
    """Scores divided by their maxima (no division by 0); the maxima are
    scalar subqueries of the same plan."""
    top_a = state.agg(F.max("authority")).scalar()
    top_h = state.agg(F.max("hub")).scalar()
    return state.select(
        "id",
        F.when(F.coalesce(top_a, F.lit(0.0)) == 0, F.col("authority")).otherwise(F.col("authority") / top_a).alias("authority"),
        F.when(F.coalesce(top_h, F.lit(0.0)) == 0, F.col("hub")).otherwise(F.col("hub") / top_h).alias("hub"),
    )


def hits(
    link_edges: DataFrame,
    rounds: int = 10,
    initial: DataFrame | None = None,
    normalize: str | None = None,
    first_round: int = 1,
    store: Callable[[int, DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """HITS over the saved-graph layout; returns ``(id, authority, hub)``.

    Every round reads the previous one: ``a'(v) = sum over u->v of h(u)`` and
    ``h'(u) = sum over u->v of a(v)``, parallel edges counted, the whole graph
    used.  Scores start at 1, or at ``initial(id, authority, hub)`` where a
    NULL or missing score is 0 and fractions count to 18 decimals.
    ``normalize="max"`` divides the scores by the largest one, which gives the
    same as dividing in every round.  A vertex without in-edges has authority 0
    and one without out-edges hub 0 once a round has run.
    ``store(k, state)`` replaces the checkpoint of ``state(id, authority,
    hub)``, whose scores are decimal text: it must write it somewhere reliable
    and return it read back.
    """
    degrees = cut_lineage(vertex_degrees(link_edges))
    one = F.lit("1")
    if initial is None:
        state = degrees.select("id", one.alias("authority"), one.alias("hub"))
    else:
        state = cut_lineage(degrees.select("id").join(initial.select("id", "authority", "hub"), "id", "left"))
    if rounds > 0:
        widest, edges = degrees.agg(F.max(F.greatest("in_degree", "out_degree")), F.sum("in_degree")).first()
        top = state.agg(F.max(F.greatest(F.col("authority").cast("double"), F.col("hub").cast("double")))).first()[0]
        partitions = edge_partitions(edges or 0)
        hot = cut_lineage(hot_targets(degrees))
        by_src = partitioned_edges(link_edges, "src", partitions)
        by_dst = salted_edges_by_dst(link_edges, hot).repartition(partitions, "dst", "salt").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for k in range(first_round, first_round + rounds):
                # Early scores are short, so they need fewer parts than the last ones.
                digits = Digits.for_sums(top or 0.0, widest or 0, k - first_round + 1, 0 if initial is None else 2)
                authority = authority_step(state.select("id", "hub"), by_src, digits)
                hub = hub_step(state.select("id", "authority"), by_dst, hot, digits)
                after = authority.join(hub, "id", "full")
                state = cut_lineage(after) if store is None else store(k, after)
        finally:
            by_src.unpersist()
            by_dst.unpersist()
    result = degrees.select("id").join(state, "id", "left").select(
        "id", *(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in ("authority", "hub"))
    )
    return _normalised(result) if normalize == "max" else result


# --------------------------------------------------------------------------- reports


def top_pages(scores: DataFrame, col: str, k: int = 30, tie_cols: tuple[str, ...] = ("url",)) -> DataFrame:
    """The ``k`` best rows by ``col`` (descending, ties by ``tie_cols``), with
    ``position`` from 1.  Spark keeps a top-``k`` per partition, so only
    ``k`` rows per task reach the final merge."""
    order = [F.col(col).desc(), *[F.col(c).asc() for c in tie_cols]]
    best = scores.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return best.withColumn("position", F.row_number().over(w).cast("int"))


def label_scores(scores: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Attach each id's URL from the dictionary; ids without one are left out."""
    return scores.join(dictionary.select("id", "url"), "id", "inner")
