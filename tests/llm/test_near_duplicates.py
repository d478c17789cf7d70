"""Fingerprints by their definition; groups against comparing every pair."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash
from made_texts import ODD_TEXTS, odd_documents, text, words

from brokerledger.llm import components
from brokerledger.llm import near_duplicates as nd
from brokerledger.llm.components import connected_components


def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not found:
        return 0
    shingles = [" ".join(found[i : i + 4]) for i in range(max(1, len(found) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, edges) -> dict:
    least = {n: n for n in nodes}

    def root(n):
        while least[n] != n:
            n = least[n]
        return n

    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        least[b] = a
    return {n: root(n) for n in nodes}


def test_fingerprints_follow_their_definition():
    r = random.Random(1)
    made = [text(r, words(1, 50) + ["ÉCOLE", "Mixed"], r.randint(0, 30)) for _ in range(100)]
    for t in made + [t for t in ODD_TEXTS if not t or len(t) < 1000]:
        assert nd.fingerprint(t) == plain_fingerprint(t), t


def test_any_two_fingerprints_within_four_bits_share_a_key():
    r = np.random.default_rng(0)
    left = r.integers(-(1 << 63), 1 << 63, 20_000)
    right = left.copy()
    for _ in range(4):
        flips = np.left_shift(np.uint64(1), r.integers(0, 64, len(left)).astype(np.uint64)).view(np.int64)
        right ^= np.where(r.random(len(left)) < 0.9, flips, 0)
    keys = [set(zip(owner.tolist(), key.tolist())) for key, owner in map(nd.fingerprint_keys, (left, right))]
    assert {owner for owner, _ in keys[0] & keys[1]} == set(range(len(left)))


def test_groups_equal_those_of_comparing_every_pair(spark):
    r = random.Random(6)
    known = words(3, 500)
    made = []
    for _ in range(40):
        t = text(r, known, 300).split()
        for _ in range(r.randint(1, 25)):  # near copies differ in a word or two
            copy = list(t)
            for _ in range(r.randint(0, 2)):
                copy[r.randrange(len(copy))] = r.choice(known)
            made.append(" ".join(copy))
    r.shuffle(made)
    made += [None, "", "  ", made[0], made[0]]
    rows = nd.near_duplicates(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")).collect()
    bits = {i: plain_fingerprint(t) for i, t in enumerate(made)}
    edges = [(a, b) for a in bits for b in range(a) if (bits[a] ^ bits[b]).bit_count() <= 4]
    expected = plain_components(bits, edges)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {i: (f"{bits[i]:016x}", expected[i]) for i in bits}


def test_a_crowd_under_one_key_is_linked_whole(spark):
    r = random.Random(2)
    nodes = {0}
    while len(nodes) < 400:  # a chain of small steps, close to its start and far from its end
        nodes.add(r.choice(sorted(nodes)) ^ (1 << r.randrange(14)) ^ (1 << r.randrange(14)))
    nodes |= {r.getrandbits(62) for _ in range(200)}
    df = spark.createDataFrame([(n,) for n in nodes], "bits long")
    found = {r.node: r.component for r in connected_components(nd.links(df)).collect()}
    edges = [(a, b) for a in nodes for b in nodes if a < b and (a ^ b).bit_count() <= 4]
    assert {n: found.get(n, n) for n in nodes} == plain_components(nodes, edges)


def test_crowded_keys_are_split_without_losing_a_link(spark):
    r = random.Random(5)
    nodes = {0}
    while len(nodes) < 900:  # few bits set, as in fingerprints of short texts
        node = sum(1 << b for b in range(63) if r.random() < 0.08)
        nodes |= {node, node ^ sum({1 << r.randrange(63) for _ in range(4)})}
    df = spark.createDataFrame([(n,) for n in nodes], "bits long")
    keys, owner = nd.fingerprint_keys(np.array(sorted(nodes)))
    members = np.array(sorted(nodes))[owner]
    marks = nd.crowded_keys(spark.createDataFrame([(k,) for k in keys.tolist()], "key long"), 20)
    times = dict(zip(*(x.tolist() for x in np.unique(keys, return_counts=True))))
    assert {k for k in times if marks[k >> 3] >> (k & 7) & 1} == {k for k, n in times.items() if n >= 20} != set()
    narrow = np.unique(nd.split_crowded(keys, members, marks)[0], return_counts=True)[1]
    assert narrow.max() < max(times.values()) / 2
    edges = [(a, b) for a in nodes for b in nodes if a < b and (a ^ b).bit_count() <= 4]
    expected = plain_components(nodes, edges)
    for crowded_key in (1, 20):
        found = {r.node: r.component for r in connected_components(nd.links(df, crowded_key=crowded_key)).collect()}
        assert {n: found.get(n, n) for n in nodes} == expected


def test_components_of_random_graphs(spark):
    r = random.Random(8)
    edges = [(r.randrange(900), r.randrange(900)) for _ in range(500)] + [(2000 + i, 2001 + i) for i in range(60)]
    edges += [(5000, 5001 + i) for i in range(300)] + edges[:20]
    df = spark.createDataFrame(edges + [(None, 3), (4, None)], "u long, v long")
    rows = connected_components(df).collect()
    linked = {n for a, b in edges if a != b for n in (a, b)}
    assert len(rows) == len(linked)
    expected = plain_components({n for e in edges for n in e}, edges)
    assert {r.node: r.component for r in rows} == {n: expected[n] for n in linked}
    assert connected_components(df.limit(0)).collect() == []


def test_the_checksum_of_many_links_stays_in_range(spark):
    df = spark.range(20_000_000).selectExpr("id + 1 AS u", "0L AS v")
    state = components._summary(df)
    assert state[0] == 20_000_000
    assert state != components._summary(df.selectExpr("u", "IF(u = 7, 1L, v) AS v"))


def test_odd_rows_and_empty_tables(spark):
    df = odd_documents(spark, "fingerprint")
    rows = nd.near_duplicates(df).collect()
    assert len(rows) == df.count()
    assert {r.component_id for r in rows if r.fingerprint == "0" * 16} == {0}
    kept = nd.keep_one(df)
    assert kept.columns == df.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and set(ids) == {r.component_id for r in rows}
    assert nd.near_duplicates(df.limit(0)).collect() == []
    assert nd.keep_one(df.limit(0)).collect() == []


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    r, known = random.Random(3), words(3, 500)
    a, b, c, d = (text(r, known, 60) for _ in range(4))
    made = [(None, a), (None, b), (None, b), (7, c), (7, c), (7, d), (None, d), (9, d)]
    kept = nd.keep_one(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert sorted(map(str, kept)) == sorted(f"Row(doc_id={i}, text={t!r})" for i, t in [(None, a), (None, b), (7, c), (7, d)])
