"""Codes and codebooks against comparing every part with every entry."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from brokerledger.llm import vector_codes as vc

SCHEMA = "vec_id long, embedding array<float>, codes string"


def plain_codes(rows: list[tuple], rounds: int = 4) -> tuple[list[tuple], list]:
    """(vec_id, codes, error) of usable rows, and the final codebooks, in whole numbers."""
    usable = [(i, [math.floor(1024 * x) for x in v]) for i, v, _ in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    usable.sort()
    width = len(usable[0][1]) // 4
    parts = [[v[p * width : (p + 1) * width] for _, v in usable] for p in range(4)]
    books = [part[:256] for part in parts]
    away = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for turn in range(rounds + 1):
        given = [[min(range(len(books[p])), key=lambda e: (away(x, books[p][e]), e)) for x in parts[p]] for p in range(4)]
        if turn == rounds:
            break
        for p in range(4):
            for e in range(len(books[p])):
                if own := [x for x, g in zip(parts[p], given[p]) if g == e]:
                    books[p][e] = [sum(c) // len(own) for c in zip(*own)]
    rows = [(i, [given[p][n] for p in range(4)], sum(away(parts[p][n], books[p][given[p][n]]) for p in range(4))) for n, (i, _) in enumerate(usable)]
    return rows, books


def made_vectors(count: int, width: int) -> list[tuple]:
    r = random.Random(width)
    centres = [[r.uniform(-1, 1) for _ in range(width)] for _ in range(20)]
    rows = [(i, [float(np.float32(x + r.gauss(0, 0.02))) for x in r.choice(centres)], "own") for i in range(count)]
    rows += [(count + i, rows[3][1], None) for i in range(40)] + [rows[0], rows[0]]  # equal vectors and repeated rows
    r.shuffle(rows)
    return rows


@pytest.mark.parametrize("count, width", [(700, 8), (100, 4)])
def test_codes_equal_those_of_comparing_every_pair(spark, count, width):
    rows = made_vectors(count, width)
    rows += [(9000, None, None), (9001, [None] * width, None), (9002, [math.nan] * width, None), (9003, [math.inf] * width, None), (9004, [], None)]
    codes = vc.compress(spark.createDataFrame(rows, SCHEMA).repartition(3))
    expected, books = plain_codes(rows)
    assert codes.codebooks.tolist() == books
    assert sorted((r.vec_id, r.codes, r.error) for r in codes.table.collect()) == sorted(expected)


def test_trees_hold_every_point_once_within_reach():
    r = np.random.default_rng(4)
    points = np.concatenate([r.integers(-500, 500, (3000, 6)), np.zeros((200, 6), dtype=np.int64)])
    tree = vc.CoverTree.build(points)
    assert sorted(tree.order.tolist()) == list(range(len(points)))
    for at in range(len(tree.point)):
        members = points[tree.order[tree.first[at] : tree.last[at]]]
        assert math.isclose(np.sqrt(((members - points[tree.point[at]]) ** 2).sum(axis=1)).max(), tree.reach[at])
        if tree.child_last[at]:
            children = slice(tree.child_first[at], tree.child_last[at])
            assert (tree.last - tree.first)[children].sum() == len(members)


def test_whole_nodes_are_assigned_in_clustered_data():
    points = np.array([v for _, v, _ in made_vectors(5000, 8)])
    points = np.floor(points * 1024).astype(np.int64)
    tree = vc.CoverTree.build(points)
    _, (singles, _) = vc.assign(tree, points, np.unique(points[::250] // 400 * 400, axis=0))
    assert len(singles) < len(points) / 2


def test_no_vectors_and_wrong_lengths(spark):
    none = vc.compress(spark.createDataFrame([(1, None, "x")], SCHEMA))
    assert none.table.columns == ["vec_id", "codes", "error"] and none.table.collect() == [] and none.codebooks.size == 0
    mixed = spark.createDataFrame([(1, [1.0] * 4, "x"), (2, [1.0] * 8, "x"), (None, [2.0] * 4, "x")], SCHEMA)
    assert {r.vec_id for r in vc.compress(mixed).table.collect()} == {1, None}
    with pytest.raises(ValueError):
        vc.compress(spark.createDataFrame([(1, [1.0] * 5, "x")], SCHEMA))
