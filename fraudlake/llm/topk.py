"""Exact top-k search by inner product with Fagin's threshold algorithm.

Vectors are cut into blocks. Within a block each dimension has a list of the
vectors sorted by that component. For a query the lists are read in parallel
from the end that scores best; each vector met is scored in full. No unmet
vector can score more than the sum over all dimensions of query component times
list value at the current depth; once that bound is below the k-th result, the
rest of the block is skipped. Vectors that point evenly in all directions keep
the bound high, so most of their block is met.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

#: Vectors in a candidate block and queries in a query block.
BLOCK, QUERY_BLOCK = 8192, 1024
#: Depth of the first look into the lists, and how many times deeper each further one goes.
FIRST_DEPTH, STEP = 8, 4


def _scaled(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """Ids and whole-number vectors; vectors without components or with missing or non-finite ones are left out."""
    value = F.col(vector_col)
    usable = (F.size(value) > 0) & ~F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.filter(usable).select(F.col(id_col).cast("long").alias("id"), F.transform(value, lambda x: F.floor(scale * x.cast("double")).cast("long")).alias("vector"))


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores, ties to the smaller id."""
    if len(scores) > 4 * k:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
        ids, scores = ids[near], scores[near]
    first = np.lexsort((ids, -scores))[:k]
    return ids[first], scores[first]


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The ``k`` best of a block for each query, without the query's own row: query id, ids, scores."""
    order = np.argsort(vectors, axis=0, kind="stable")
    lists = np.take_along_axis(vectors, order, axis=0)
    size = len(ids)
    for query_id, query in zip(query_ids, queries, strict=True):
        # A query of zeros scores 0 with every vector; any one list leads to all of them.
        used = np.flatnonzero(query) if query.any() else np.zeros(1, np.int64)
        up = query[used] > 0
        unmet = ids != query_id
        best_ids, best_scores = np.empty(0, np.int64), np.empty(0, np.int64)
        start, depth = 0, min(FIRST_DEPTH, size)
        while start < size:
            rows = np.arange(start, depth)[:, None]
            met = np.zeros(size, bool)
            met[order[np.where(up, size - 1 - rows, rows), used]] = True
            met = np.flatnonzero(met & unmet)
            unmet[met] = False
            # Float arithmetic is exact here: whole numbers stay far below 2**53.
            scores = (vectors[met] @ query).astype(np.int64)
            best_ids, best_scores = _best(np.concatenate((best_ids, ids[met])), np.concatenate((best_scores, scores)), k)
            bound = lists[np.where(up, size - depth, depth - 1), used] @ query[used]
            if not unmet.any() or (len(best_scores) == k and bound < best_scores[-1]):
                break
            start, depth = depth, min(STEP * depth, size)
        yield int(query_id), best_ids, best_scores


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` highest inner products of every query with all vectors but its own row.

    Components are turned into whole numbers ``floor(scale * x)`` first, so scores
    are exact. Returns ``query_id, rank, vec_id, score``; ties go to the smaller
    id; fewer than ``k`` rows where there are fewer vectors. Vectors that are null
    or empty or hold null or non-finite components take no part. Vectors of different
    lengths have no inner product, so a query meets those of its own length only.
    """
    blocked = lambda rows, size: rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(size)).cast("int"))
    candidates, asked = (_scaled(rows, id_col, vector_col, scale) for rows in (vectors, queries))
    blocks, query_blocks = (max(1, -(-rows.count() // size)) for rows, size in ((vectors, BLOCK), (queries, QUERY_BLOCK)))
    schema = "query_id long, vec_id long, score long"

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple[int, np.ndarray, np.ndarray]] = []
        if left.num_rows and right.num_rows:
            a, b = (np.array(side.column("vector").combine_chunks().flatten().to_numpy(), np.float64).reshape(side.num_rows, -1) for side in (left, right))
            found = list(search_block(left.column("id").to_numpy(), a, right.column("id").to_numpy(), b, k))
        columns = [np.repeat([f[0] for f in found], [len(f[1]) for f in found]).astype(np.int64), *(np.concatenate([f[i] for f in found] or [np.empty(0, np.int64)]) for i in (1, 2))]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    # Every pair of a candidate block and a query block meets in one task of bounded size.
    left = blocked(candidates, blocks).withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    right = blocked(asked, query_blocks).withColumnRenamed("block", "query_block").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    keys = "block", "query_block", F.size("vector").alias("length")
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, schema)
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", F.col("vec_id").alias(id_col), "score")
