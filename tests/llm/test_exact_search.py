"""The search against comparing every pair."""

from __future__ import annotations

import math
import random

import pytest

from brokerledger.llm import exact_search


def every_pair(vectors, wanted, k):
    fixed = {}
    for i, v in vectors:
        if v is not None and all(x is not None and math.isfinite(x) for x in v):
            fixed.setdefault(i, [math.floor(1024 * x) for x in v])
    out = []
    for q in sorted(i for i in fixed if wanted(i)):
        scores = [(-sum(a * b for a, b in zip(fixed[q], v)), i) for i, v in fixed.items() if i != q and len(v) == len(fixed[q])]
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return out


def searched(spark, vectors, wanted, k, **options):
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<float>").repartition(5)
    fixed = exact_search.fixed_point(df)
    found = exact_search.top_k(fixed, fixed.where(wanted), k, **options)
    return sorted(tuple(r) for r in found.collect())


@pytest.mark.parametrize("block", [3, 50_000])
def test_equals_comparing_every_pair(spark, block):
    r = random.Random(2)
    # Values in eighths are exact in single precision; few distinct ones make many ties.
    vectors = [(i, [r.randint(-8, 8) / 8 for _ in range(6)]) for i in range(400)]
    vectors += [(1000 + i, vectors[7][1]) for i in range(30)]
    assert searched(spark, vectors, "vec_id % 20 = 0", 10, query_block=block) == every_pair(vectors, lambda i: i % 20 == 0, 10)


def test_odd_vectors_take_no_part(spark):
    vectors = [
        (0, [1.0, 0.5]), (1, None), (2, [float("nan"), 1.0]), (3, [float("inf"), 1.0]), (4, [None, 1.0]),
        (5, [-1.0, -0.5]), (6, [1.0, 0.5]), (7, [1.0]), (8, []), (9, []), (10, [0.0, 0.0]),
    ]
    assert searched(spark, vectors, "true", 10) == every_pair(vectors, lambda i: True, 10)


def test_one_vector_and_none(spark):
    assert searched(spark, [(1, [1.0])], "true", 10) == []
    assert searched(spark, [], "true", 10) == []
