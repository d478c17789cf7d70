"""Groups against those of comparing the shingle sets of every pair."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from made_texts import ODD_TEXTS, odd_documents, text, words
from test_near_duplicates import plain_components

from brokerledger.llm import minhash_duplicates as md
from brokerledger.llm.byte_text import Texts


def plain_set(text: str | None) -> frozenset:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return frozenset(tuple(found[i : i + 4]) for i in range(max(1, len(found) - 3))) if found else frozenset()


def plain_groups(texts: dict[int, str | None], percent: int = 80) -> dict[int, tuple]:
    sets = {i: plain_set(t) for i, t in texts.items()}
    edges = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    least = plain_components(sorted(sets), edges)
    return {i: (len(sets[i]), least[i], least[i] == i) for i in sets}


def near_copies(seed: int, texts: int, copies: int, changes: int, length: int = 120) -> list[str]:
    """Invented texts, each with copies in which up to ``changes`` words differ."""
    r, known, made = random.Random(seed), words(seed, 400), []
    for _ in range(texts):
        t = text(r, known, length).split()
        for _ in range(r.randint(1, copies)):
            copy = list(t)
            for _ in range(r.randint(0, changes)):
                copy[r.randrange(length)] = r.choice(known)
            made.append(" ".join(copy))
    r.shuffle(made)
    return made


def groups(spark, texts: list, percent: int = 80) -> dict:
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in md.near_duplicates(df, percent).collect()}


@pytest.mark.parametrize("percent", [80, 90])
def test_groups_equal_those_of_comparing_every_pair(spark, percent):
    made = near_copies(1, 40, 12, 6) + [t for t in ODD_TEXTS if not t or len(t) < 1000]
    made += [made[0], made[0].upper(), "one two", "One  two", "one two three"]
    assert groups(spark, made, percent) == plain_groups(dict(enumerate(made)), percent)


def test_a_crowded_bucket_is_compared_in_blocks(spark, monkeypatch):
    """Every two blocks meet once, also where most members are one component already."""
    monkeypatch.setattr(md, "BLOCK", 8)
    made = near_copies(2, 3, 150, 14, 200)
    assert groups(spark, made) == plain_groups(dict(enumerate(made)))


def test_similar_sets_stay_possible_and_others_are_pruned():
    r = np.random.default_rng(3)
    bounds, sizes = md.least_matches(), {}
    for similarity in (0.8, 0.3):
        left = r.integers(0, 256, (20_000, md.HASHES), dtype=np.uint8)
        other = r.integers(0, 256, left.shape, dtype=np.uint8)
        right = np.where(r.random(left.shape) < similarity, left, other)
        sizes[similarity] = len(md.compare(left, right, bounds)[0])
    assert sizes[0.8] >= 19_999 and sizes[0.3] == 0


def test_signatures_estimate_similarity():
    made = near_copies(4, 1, 2, 0) + near_copies(5, 1, 2, 0)
    base = text(random.Random(6), words(6, 3000), 2000).split()
    made = [" ".join(base), " ".join(base[:1500])]
    keys, of = md.shingles(Texts(pa.array(made)))
    found = md.signatures(keys, of, 2)
    sets = [plain_set(t) for t in made]
    assert [int((of == i).sum()) for i in (0, 1)] == [len(s) for s in sets]
    assert abs(np.mean(found[0] == found[1]) - len(sets[0] & sets[1]) / len(sets[0] | sets[1])) < 0.12


def test_odd_rows_and_empty_tables(spark):
    df = odd_documents(spark, "component_id")
    rows = md.near_duplicates(df).collect()
    assert len(rows) == df.count()
    empty = [r for r in rows if r.n_shingles == 0]
    assert all(r.kept and r.component_id == r.doc_id for r in empty) and len(empty) > 4
    assert [r.component_id for r in rows if r.doc_id is None] == [None]
    assert md.near_duplicates(df.limit(0)).collect() == []
    unnamed = spark.createDataFrame([(None, "a b c d e"), (None, "a b c d e"), (4, "A b c d e")], "doc_id long, text string")
    assert sorted((r.component_id, r.kept) for r in md.near_duplicates(unnamed).collect()) == [(4, False), (4, False), (4, True)]
