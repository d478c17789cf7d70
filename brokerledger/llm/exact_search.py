"""Exact top-k search with vector approximations.

Vectors are compared by the inner product of their components in fixed point,
floor(1024 x). Each component of a candidate is also put in one of 256 cells.
A scan of the one-byte cells bounds every candidate's score from both sides;
exact vectors are then read in the order of their upper bounds until no bound
left can beat the k-th best score found. The result is that of comparing every
pair.

Queries are handled in blocks of stated size. Each block is sent to the tasks,
which scan their own candidates and return k rows per query at most.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 1024

#: Queries sent out at once, and what a task compares at once.
QUERY_BLOCK = 50_000
QUERY_STEP = 256
CANDIDATE_STEP = 16_384

CELLS = 256


def usable(embedding: str) -> Column:
    """True for vectors without NULL, infinite or undefined components."""
    v = F.col(embedding)
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(v.isNotNull() & fine, F.lit(False))


def fixed_point(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """vec_id and ``v``, the usable vectors in fixed point."""
    v = F.transform(F.col(embedding), lambda x: F.floor(x.cast("double") * SCALE))
    return vectors.where(usable(embedding)).select(F.col(vec_id).cast("long").alias("vec_id"), v.alias("v"))


class Approximations:
    """The cells of a block of candidates and the score bounds they give."""

    def __init__(self, exact: np.ndarray):
        self.low = exact.min(initial=0)
        self.width = max(1, math.ceil((int(exact.max(initial=0)) - int(self.low) + 1) / CELLS))
        self.cells = ((exact - self.low) // self.width).astype(np.uint8)
        self._floor = self.cells.astype(np.float64) * self.width + float(self.low)

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores (queries x candidates) at the cells' lower corners, and by how
        much each query's true scores can lie under and over them."""
        q = queries.astype(np.float64)
        under = np.minimum(q, 0).sum(axis=1) * (self.width - 1)
        over = np.maximum(q, 0).sum(axis=1) * (self.width - 1)
        return q @ self._floor.T, under, over


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def search_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, exact: np.ndarray, k: int, found: dict
) -> None:
    """Bring ``found``, the best ids and scores of each query so far, up to date with a block of candidates."""
    marks = Approximations(exact)
    for lo in range(0, len(queries), QUERY_STEP):
        corner, under, over = marks.bounds(queries[lo : lo + QUERY_STEP])
        for row, query_id in enumerate(query_ids[lo : lo + QUERY_STEP].tolist()):
            at, q = corner[row], queries[lo + row]
            best_ids, best = found.get(query_id, (ids[:0], np.empty(0, dtype=np.int64)))
            sure = best[-1] if len(best) == k else -np.inf
            at[ids == query_id] = -np.inf
            if len(at) >= k:  # k candidates score at least this
                sure = max(sure, np.partition(at, -k)[-k] + under[row])
            left = np.flatnonzero((at + over[row] >= sure - 1) & (at > -np.inf))
            left = left[np.argsort(-at[left], kind="stable")]
            step = 4 * k
            while len(left) and (len(best) < k or at[left[0]] + over[row] >= best[-1] - 1):
                read, left = left[:step], left[step:]
                best_ids, best = _best(np.concatenate([best_ids, ids[read]]), np.concatenate([best, exact[read] @ q]), k)
                step *= 4
            found[query_id] = best_ids, best


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of equal length as one matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def top_k(candidates: DataFrame, queries: DataFrame, k: int = 10, query_block: int = QUERY_BLOCK) -> DataFrame:
    """The k candidates with the highest inner product for each query: query_id, rank, vec_id, score.

    Both inputs come from ``fixed_point``. A query is not its own candidate;
    ties go to the smaller vec_id; a query with fewer candidates gets them all.
    Only vectors of equal length are compared. Where rows repeat a query's id,
    its smallest vector is the query, and every candidate row counts. Scores
    are exact while they fit into 53 bits.
    """
    schema = "query_id long, vec_id long, score long"
    wanted = queries.groupBy("vec_id").agg(F.min("v").alias("v")).withColumn("size", F.size("v"))
    blocks = []
    for size, count in sorted(wanted.groupBy("size").count().collect()):
        n = math.ceil(count / query_block)
        same = candidates.where(F.size("v") == size)
        for block in range(n):
            own = wanted.where((F.col("size") == size) & (F.pmod(F.xxhash64("vec_id"), F.lit(n)) == block)).toArrow()
            own = own.sort_by("vec_id").combine_chunks()
            query_ids = own["vec_id"].to_numpy()
            matrix = _matrix(own["v"].combine_chunks()) if size else np.zeros((len(own), 0), dtype=np.int64)
            blocks.append(same.mapInArrow(_searcher(query_ids, matrix, k), schema))
    if not blocks:
        found = candidates.sparkSession.createDataFrame([], schema)
    else:
        found = reduce(DataFrame.unionAll, blocks)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("vec_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _searcher(query_ids: np.ndarray, queries: np.ndarray, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict = {}
        for batch in batches:
            for at in range(0, batch.num_rows, CANDIDATE_STEP):
                part = batch.slice(at, CANDIDATE_STEP)
                exact = _matrix(part.column(1)) if queries.shape[1] else np.zeros((part.num_rows, 0), dtype=np.int64)
                search_block(query_ids, queries, part.column(0).to_numpy(zero_copy_only=False), exact, k, found)
        if found:
            sizes = [len(ids) for ids, _ in found.values()]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(np.array(list(found), dtype=np.int64), sizes)),
                    pa.array(np.concatenate([ids for ids, _ in found.values()])),
                    pa.array(np.concatenate([s for _, s in found.values()]).astype(np.int64)),
                ],
                names=["query_id", "vec_id", "score"],
            )

    return run
