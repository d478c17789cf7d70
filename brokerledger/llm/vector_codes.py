"""Compressing vectors to short codes with codebooks fitted by Lloyd's rounds.

A vector is cut into equal parts, and each part is replaced by the number of
the nearest entry in the codebook of its position. Entries move to the mean of
the parts they were given, for a fixed number of rounds.

Blocks of vectors are put into cover trees once, one tree per part position:
each node has a routing point, the distance to its farthest member, and the
count and sum of its members. In every round a node whose members are all
nearest to one entry, by the triangle inequality, is assigned whole with its
count and sum. Only nodes that could be split between entries are opened, and
at their end single parts are compared with all entries. The result is that of
comparing every part with every entry.

Trees are kept as a table in the shared folder. A round sends back one sum per
entry and component, so what reaches the driver does not grow with the table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brokerledger.llm.exact_search import SCALE, usable
from brokerledger.plans.store import new_run_dir, write_table

PARTS = 4
ENTRIES = 256
ROUNDS = 4

#: Nodes of up to so many members are not divided further.
LEAF = 16

#: A child reaches at most so much of its parent's distance.
SHRINK = 0.6

#: Parts compared with all entries at once.
STEP = 16_384

#: Components up to this size keep all squared distances exact in a double.
LARGEST = 1 << 22


@dataclass
class CoverTree:
    """Nodes over one block of points; a node's members are ``order[first:last]``.

    Children of a node are the nodes ``child_first`` to ``child_last``; a leaf
    has none.
    """

    order: np.ndarray
    point: np.ndarray
    reach: np.ndarray
    first: np.ndarray
    last: np.ndarray
    child_first: np.ndarray
    child_last: np.ndarray

    NAMES = ("order", "point", "reach", "first", "last", "child_first", "child_last")

    @classmethod
    def build(cls, points: np.ndarray) -> CoverTree:
        """Divide the points from the top: each child keeps what lies close to its
        routing point, so routing points of siblings lie farther apart than that."""
        x = points.astype(np.float64)
        order = np.arange(len(x))
        away = np.sqrt(((x - x[0]) ** 2).sum(axis=1))
        nodes = [[0, away.max(), 0, len(x), 0, 0]]
        distances = {0: away}
        for at, node in enumerate(nodes):  # grows while it is walked
            routing, reach, first, last, _, _ = node
            if last - first <= LEAF or reach == 0:
                distances.pop(at, None)
                continue
            left, away = order[first:last].copy(), distances.pop(at)
            node[4], start = len(nodes), first
            while len(left):
                near = away <= reach * SHRINK
                members, to = left[near], away[near]
                order[start : start + len(members)] = members
                distances[len(nodes)] = to
                nodes.append([routing, to.max(), start, start + len(members), 0, 0])
                start += len(members)
                left = left[~near]
                if len(left):
                    routing = left[0]
                    away = np.sqrt(((x[left] - x[routing]) ** 2).sum(axis=1))
            node[5] = len(nodes)
        return cls(order, *(np.array(c) for c in zip(*nodes)))

    def totals(self, points: np.ndarray) -> np.ndarray:
        """The sum of each node's members."""
        running = np.zeros((len(points) + 1, points.shape[1]), dtype=np.int64)
        np.cumsum(points[self.order], axis=0, out=running[1:])
        return running[self.last] - running[self.first]


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of every point to every entry."""
    p, e = points.astype(np.float64), entries.astype(np.float64)
    return (p * p).sum(axis=1)[:, None] - 2 * (p @ e.T) + (e * e).sum(axis=1)


def assign(tree: CoverTree, points: np.ndarray, entries: np.ndarray) -> tuple[list[tuple[np.ndarray, np.ndarray]], tuple[np.ndarray, np.ndarray]]:
    """The nearest entry of every point, ties to the smaller number.

    Returned are the nodes assigned whole, with their entries, and the single
    points compared, with theirs.
    """
    whole, singles = [], []
    nodes = np.zeros(1 if len(points) else 0, dtype=np.int64)
    while len(nodes):
        opened = []
        for at in range(0, len(nodes), STEP):
            part = nodes[at : at + STEP]
            away = np.sqrt(squared_distances(points[tree.point[part]], entries))
            nearest = away.argmin(axis=1)
            best = away[np.arange(len(part)), nearest]
            away[np.arange(len(part)), nearest] = np.inf
            # Rounding stays far below the margin: distances are roots of whole numbers.
            sure = best + 2 * tree.reach[part] < away.min(axis=1) * (1 - 1e-9) - 1e-9
            whole.append((part[sure], nearest[sure]))
            opened.append(part[~sure])
        nodes = np.concatenate(opened)
        leaf = tree.child_last[nodes] == 0
        singles += [tree.order[a:b] for a, b in zip(tree.first[nodes[leaf]].tolist(), tree.last[nodes[leaf]].tolist())]
        inner = nodes[~leaf]
        count = tree.child_last[inner] - tree.child_first[inner]
        nodes = np.repeat(tree.child_first[inner] - np.cumsum(count) + count, count) + np.arange(count.sum())
    left = np.concatenate([np.empty(0, dtype=np.int64), *singles])
    found = [squared_distances(points[left[at : at + STEP]], entries).argmin(axis=1) for at in range(0, len(left), STEP)]
    return whole, (left, np.concatenate([np.empty(0, dtype=np.int64), *found]))


def entry_sums(tree: CoverTree, points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """The count of each entry's points, and their sum (entries x 1 + components)."""
    out = np.zeros((len(entries), 1 + points.shape[1]), dtype=np.int64)
    totals = tree.totals(points)
    whole, (singles, nearest) = assign(tree, points, entries)
    for nodes, to in whole:
        np.add.at(out[:, 0], to, tree.last[nodes] - tree.first[nodes])
        np.add.at(out[:, 1:], to, totals[nodes])
    np.add.at(out[:, 0], nearest, 1)
    np.add.at(out[:, 1:], nearest, points[singles])
    return out


def nearest_entries(tree: CoverTree, points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """The number of each point's nearest entry."""
    out = np.empty(len(points), dtype=np.int64)
    whole, (singles, nearest) = assign(tree, points, entries)
    out[singles] = nearest
    for nodes, to in whole:
        for a, b, entry in zip(tree.first[nodes].tolist(), tree.last[nodes].tolist(), to.tolist()):
            out[tree.order[a:b]] = entry
    return out


_TREE = ", ".join(f"{c} array<binary>" for c in CoverTree.NAMES)
_KINDS = {"reach": np.float64}


def _write_trees(vectors: DataFrame, size: int, path: str) -> DataFrame:
    """One row for each block of vectors: what is kept of their rows, their points, and a tree per part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, PARTS, size // PARTS)
            if np.abs(points).max() > LARGEST:
                raise ValueError(f"components of more than {LARGEST} in fixed point cannot be compared exactly")
            trees = [CoverTree.build(points[:, p]) for p in range(PARTS)]
            kept = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(0))
            arrays = [kept, pa.array([points.astype(np.int32).tobytes()])]
            for name in CoverTree.NAMES:
                arrays.append(pa.array([[getattr(t, name).astype(_KINDS.get(name, np.int32)).tobytes() for t in trees]]))
            yield pa.RecordBatch.from_arrays(arrays, names=["kept", "points", *CoverTree.NAMES])

    kept = T.StructField("kept", T.ArrayType(vectors.schema["kept"].dataType))
    schema = T.StructType([kept, *T.StructType.fromDDL(f"points binary, {_TREE}")])
    return write_table(vectors.select("kept", "v").mapInArrow(run, schema), path)


def _read_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple[CoverTree, np.ndarray]]]]:
    """The number of vectors in each block, and the tree and points of each part."""
    for batch in batches:
        for row in batch.select(["points", *CoverTree.NAMES]).to_pylist():
            trees = [CoverTree(*(np.frombuffer(row[n][p], dtype=_KINDS.get(n, np.int32)) for n in CoverTree.NAMES)) for p in range(PARTS)]
            count = len(trees[0].order)
            points = np.frombuffer(row["points"], dtype=np.int32).reshape(count, PARTS, -1).astype(np.int64)
            yield count, [(tree, np.ascontiguousarray(points[:, p])) for p, tree in enumerate(trees)]


def _next_codebooks(trees: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The mean of what each entry is given, rounded down; entries given nothing stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), dtype=np.int64)
        for _, parts in _read_trees(batches):
            for p, (tree, points) in enumerate(parts):
                sums[p] += entry_sums(tree, points, codebooks[p])
        at = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums.reshape(-1)[at])], names=["at", "total"])

    found = trees.drop("kept").mapInArrow(run, "at long, total long").groupBy("at").agg(F.sum("total").alias("total")).toArrow()
    sums = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), dtype=np.int64)
    sums.reshape(-1)[found["at"].to_numpy()] = found["total"].to_numpy()
    count = sums[:, :, :1]
    return np.where(count > 0, sums[:, :, 1:] // np.maximum(count, 1), codebooks)


@dataclass
class Codes:
    """``table`` has what was kept of the input, ``codes`` (the entry of each part) and ``error``, the
    squared distance to the entries; ``codebooks`` is parts x entries x components."""

    table: DataFrame
    codebooks: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all components as decimal numbers joined by commas."""
        return hashlib.sha256(",".join(map(str, self.codebooks.reshape(-1).tolist())).encode()).hexdigest()


def compress(vectors: DataFrame, keep: list[str] | None = None, vec_id: str = "vec_id", embedding: str = "embedding", rounds: int = ROUNDS) -> Codes:
    """Fit the codebooks on all vectors and code each of them.

    ``keep`` names the input columns to return, the id by default; those named
    like the results are replaced. Components are taken in fixed point,
    floor(1024 x). Vectors that are NULL or hold a NULL, infinite or undefined
    component take no part, nor do those of another length than the vector of
    the smallest id; that length must be a multiple of four. The codebooks
    start from the vectors of the 256 smallest ids, NULL ids last. Rows that
    repeat an id are coded each for itself. Without any vector there are no
    codes and no codebooks.
    """
    spark = vectors.sparkSession
    kept = F.struct(*[F.col(c) for c in ([vec_id] if keep is None else keep) if c not in ("codes", "error")]).alias("kept")
    v = F.transform(F.col(embedding), lambda x: F.floor(x.cast("double") * SCALE)).alias("v")
    whole = vectors.where(usable(embedding) & (F.size(embedding) > 0)).select(kept, F.col(vec_id).alias("id"), v)

    def smallest(of: DataFrame) -> list[list[int]]:
        return [r.v for r in of.orderBy(F.col("id").asc_nulls_last(), "v").limit(ENTRIES).select("v").collect()]

    start = smallest(whole)
    size = len(start[0]) if start else 0
    if size % PARTS:
        raise ValueError(f"vectors of {size} components cannot be cut into {PARTS} equal parts")
    schema = T.StructType([T.StructField("kept", whole.schema["kept"].dataType), *T.StructType.fromDDL("codes array<int>, error long")])
    if not start:
        return Codes(spark.createDataFrame([], schema).select("kept.*", "codes", "error"), np.zeros((PARTS, 0, 0), dtype=np.int64))
    whole = whole.where(F.size("v") == size)
    if any(len(v) != size for v in start):
        start = smallest(whole)
    trees = _write_trees(whole, size, f"{new_run_dir(spark, 'vector_codes')}/trees")
    codebooks = np.array(start, dtype=np.int64).reshape(-1, PARTS, size // PARTS).transpose(1, 0, 2)
    for _ in range(rounds):
        codebooks = _next_codebooks(trees, codebooks)
    final = np.ascontiguousarray(codebooks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, (count, parts) in enumerate(_read_trees([batch])):
                codes = np.stack([nearest_entries(tree, points, final[p]) for p, (tree, points) in enumerate(parts)], axis=1)
                error = sum(((points - final[p][codes[:, p]]) ** 2).sum(axis=1) for p, (_, points) in enumerate(parts))
                listed = pa.ListArray.from_arrays(np.arange(count + 1, dtype=np.int32) * PARTS, codes.reshape(-1).astype(np.int32))
                rows = batch.column(0).slice(at, 1).flatten()
                yield pa.RecordBatch.from_arrays([rows, listed, pa.array(error)], names=["kept", "codes", "error"])

    return Codes(trees.mapInArrow(run, schema).select("kept.*", "codes", "error"), final)
