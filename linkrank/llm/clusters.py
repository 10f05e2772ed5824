"""Exact k-means on integer vectors with an incremental distance matrix.

Each vector keeps its inner products with all centroids.  When centroids move, the
products change only by the components that moved, so late rounds, in which few
components do, cost little.  All sums are integers, so results depend neither on the
partitioning nor on the order of addition.

Vectors and products stay on the executors.  Only the sums of each cluster, a table of
as many rows as there are clusters, reach Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.context import cut_lineage

#: Components of at most this size keep every product and distance in 64 bits.
LARGEST = 2**24

_STATE = "vec_id long, components binary, products binary, cluster int, distance long"


def _updated(old: np.ndarray | None, new: np.ndarray):
    """A step that adds the change from ``old`` to ``new`` centroids to the products
    of each vector, and assigns every vector to its nearest centroid.  Without
    ``old`` the products start at zero."""
    before = np.zeros_like(new) if old is None else old
    moved = [(c, np.flatnonzero(change), change[change != 0]) for c, change in enumerate(new - before) if change.any()]
    norms = (new * new).sum(1)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            if not rows:
                continue
            if old is None:
                vectors = batch.column(1).flatten().to_numpy().reshape(rows, -1).astype(np.int32)
                products = np.zeros((rows, len(new)), np.int64)
            else:
                vectors = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.int32).reshape(rows, -1)
                products = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.int64).reshape(rows, -1).copy()
            for c, places, change in moved:
                products[:, c] += vectors[:, places] @ change
            far = norms - 2 * products
            cluster = far.argmin(1)
            wide = vectors.astype(np.int64)
            distance = far[np.arange(rows), cluster] + (wide * wide).sum(1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array([v.tobytes() for v in vectors], pa.binary()), pa.array([p.tobytes() for p in products], pa.binary()),
                    pa.array(cluster.astype(np.int32)), pa.array(distance),
                ],
                ["vec_id", "components", "products", "cluster", "distance"],
            )

    return step


def _sums(count: int, width: int):
    """Number of vectors and sum of each component, by cluster, of a partition."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, totals = np.zeros(count, np.int64), np.zeros((count, width), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int32).reshape(-1, width)
            clusters = batch.column(1).to_numpy()
            order = np.argsort(clusters, kind="stable")
            found, begin = np.unique(clusters[order], return_index=True)
            totals[found] += np.add.reduceat(vectors[order], begin, axis=0, dtype=np.int64)
            sizes += np.bincount(clusters, minlength=count)
        used = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used.astype(np.int32)), pa.array(sizes[used]), pa.array(list(totals[used]), pa.list_(pa.int64()))], ["cluster", "n", "totals"]
        )

    return add


def _moved(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids at the floor of the mean of their vectors; those without vectors stay."""
    count, width = centroids.shape
    parts = state.select("components", "cluster").mapInArrow(_sums(count, width), "cluster int, n long, totals array<long>")
    total = [F.sum(F.col("totals")[i].cast("decimal(38,0)")) for i in range(width)]
    after = centroids.copy()
    for row in parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*total).alias("totals")).collect():
        after[row["cluster"]] = [int(t) // row["n"] for t in row["totals"]]
    return after


def cluster_vectors(vectors: DataFrame, width: int = 64, k: int = 40, rounds: int = 5, seed: int = 2) -> DataFrame:
    """Assign each vector to the nearest of ``k`` centroids, by squared distance.

    ``vectors`` has ``vec_id`` and ``components``, an array of integers.  Centroids
    start as the ``k`` vectors with the smallest SHA-256 of ``seed:vec_id`` and move
    ``rounds`` times to the floor of the mean of their vectors; one without vectors
    stays.  Equal distances go to the centroid with the smaller number.

    Returns ``vec_id``, ``cluster``, ``distance``, the sums of distances over the
    cluster (``cluster_inertia``) and over all vectors (``inertia``), and the cluster's
    ``centroid``, an array.  Null arrays, arrays with nulls and arrays of another length take
    no part.  With fewer than ``k`` vectors each starts a cluster, repeated rows are
    vectors of their own, and an empty table gives an empty result.  Components beyond
    ``LARGEST`` raise an error, as their distances need more than 64 bits.
    """
    given = F.col("components")
    usable = (F.size(given) == width) & F.forall(given, lambda x: x.isNotNull())
    small = F.forall(given, lambda x: F.abs(x) <= LARGEST)
    checked = F.when(small, given).otherwise(F.raise_error(F.lit(f"components must lie within {LARGEST} of zero")).cast("array<long>"))
    kept = vectors.where(usable).select(F.col("vec_id").cast("long"), checked.cast("array<long>").alias("components"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.where("vec_id is not null").orderBy(digest, "components").limit(k).collect()
    result = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"
    if not first:
        return vectors.sparkSession.createDataFrame([], result)

    # A lost executor's part is computed again from the table: every round is a step
    # on rows, without a shuffle.
    after = np.array([row["components"] for row in first], np.int64)
    state = kept.mapInArrow(_updated(None, after), _STATE).persist(StorageLevel.MEMORY_AND_DISK)
    for _ in range(rounds):
        before, after = after, _moved(state, after)
        if (before == after).all():
            break
        older, state = state, state.mapInArrow(_updated(before, after), _STATE).persist(StorageLevel.MEMORY_AND_DISK)
        state.count()
        older.unpersist()
    assigned = cut_lineage(state.select("vec_id", "cluster", "distance"))
    state.unpersist()

    inertia = {row["cluster"]: int(row["d"]) for row in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("d")).collect()}
    clusters = vectors.sparkSession.createDataFrame(
        [(c, d, sum(inertia.values()), after[c].tolist()) for c, d in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>",
    )
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
