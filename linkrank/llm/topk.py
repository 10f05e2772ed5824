"""Exact search for the vectors with the largest inner products.

Each block of vectors has one list for every component, sorted by value.  For
all queries at once, the lists are read from their best ends, never by key.
What has been read bounds every score from below and above; reading goes on
until a few vectors can still reach a query's best scores, and only those get
their final scores.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.context import cut_lineage

BLOCK_ROWS = 16_384
QUERY_ROWS = 2_048

#: Products and sums up to this size are exact as floating-point numbers.
EXACT = 2.0**53


def integer_components(vector: str | Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component, or null if the vector is null or
    has a component that is null or not finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def best_scores(queries: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query, the places and scores of all vectors that are, or tie
    with, its ``k`` highest inner products."""
    rows, width = vectors.shape
    exact = np.abs(queries).max(initial=0) * float(np.abs(vectors).max(initial=0)) * width < EXACT
    if rows <= k or not width or not exact:
        scores = queries @ vectors.T
        kth = np.partition(scores, -k, 1)[:, -k, None] if rows > k else scores.min(1, keepdims=True)
        return [(found, line[found]) for line, bar in zip(scores, kth) for found in [np.flatnonzero(line >= bar)]]
    values = vectors.astype(np.float64)
    lists = np.sort(values, 0)
    up, down = np.maximum(queries, 0).astype(np.float64), np.minimum(queries, 0).astype(np.float64)
    out: list = [None] * len(queries)
    open_ = np.arange(len(queries))
    depth = rows // 4
    while len(open_):
        depth = min(rows, depth * 2)
        # A query reads a list from the top if its component is positive, else
        # from the bottom.  Unread entries lie between the last one read and
        # the far end of the list.
        top, bottom = lists[rows - depth], lists[depth - 1]
        a, b = up[open_], down[open_]
        high = a @ np.maximum(values, top).T + b @ np.minimum(values, bottom).T
        low = a @ np.where(values >= top, values, lists[0]).T + b @ np.where(values <= bottom, values, lists[-1]).T
        bar = np.partition(low, -k, 1)[:, -k, None]
        can = high >= bar
        done = (can.sum(1) <= max(8 * k, rows // 16)) | (depth == rows)
        for i in np.flatnonzero(done):
            found = np.flatnonzero(can[i])
            scores = vectors[found] @ queries[open_[i]]
            keep = scores >= np.partition(scores, -k)[-k]
            out[open_[i]] = found[keep], scores[keep]
        open_ = open_[~done]
    return out


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    Both tables have ``vec_id`` and ``components``, an array of integers.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal
    scores go by smaller ``vec_id``, and a query never finds its own id.  Rows
    with a null id or null components take no part, repeated rows count once,
    and only vectors as long as the query are compared.

    Blocks of queries meet blocks of vectors, and each pair of blocks gives at
    most ``k`` rows a query.
    """
    queries, vectors = (
        cut_lineage(t.select("vec_id", "components").dropna().distinct().withColumn("width", F.size("components")))
        for t in (queries, vectors)
    )
    blocks = max(1, math.ceil(vectors.count() / BLOCK_ROWS))
    groups = max(1, math.ceil(queries.count() / QUERY_ROWS))

    def dealt(table: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
        return table.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias(own), every.alias(other))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        columns: list[list] = [[], [], []]
        if left.num_rows and right.num_rows:
            query_ids, ids = (t.column("vec_id").to_numpy() for t in (left, right))
            asked, given = (
                t.column("components").combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1) for t in (left, right)
            )
            for query, (found, scores) in zip(query_ids, best_scores(asked, given, k + 1)):
                other = ids[found] != query
                found, scores = ids[found][other], scores[other]
                order = np.lexsort((found, -scores))[:k]
                for column, new in zip(columns, (np.full(len(order), query), found[order], scores[order])):
                    column.append(new)
        return pa.table({n: pa.array(np.concatenate([np.zeros(0, np.int64), *c])) for n, c in zip(("query_id", "vec_id", "score"), columns)})

    keys = ["block", "group", "width"]
    found = (
        dealt(queries, "group", groups, "block", blocks).groupBy(keys)
        .cogroup(dealt(vectors, "block", blocks, "group", groups).groupBy(keys))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
