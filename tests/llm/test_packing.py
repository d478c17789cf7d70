"""Packed sequences hold every byte once and waste little."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from brokerledger.llm.packing import pack, pack_sizes, pack_texts, sequence_texts

LENGTHS = (16, 32, 64)


def checked(rows, documents, lengths=LENGTHS) -> float:
    """Check that the pieces tile documents and sequences; returns the share of filled room."""
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, r.length))
        if r.sequence_id is None:
            assert r.length == 0 and r.position is None
        else:
            sequences[r.sequence_id, r.sequence_length].append((r.position, r.length))
    for doc_id, size in documents:
        at = 0
        for start, length in sorted(pieces[doc_id]):
            assert start == at
            at += length
        assert at == size
    assert len({s for s, _ in sequences}) == len(sequences)
    for (_, length), parts in sequences.items():
        at = 0
        for position, size in sorted(parts):
            assert position == at
            at += size
        assert at <= length and length == min(n for n in lengths if n >= at)
    return sum(size for _, size in documents) / max(1, sum(length for _, length in sequences))


def test_every_document_is_packed_once(spark):
    r = random.Random(1)
    documents = [(i, r.choice([0, 3, 16, 17, 64, 65, 1000, r.randint(1, 200)])) for i in range(2000)]
    df = spark.createDataFrame(documents, "doc_id long, length long")
    for group in (100, 50_000):
        assert checked(pack(df, LENGTHS, group_documents=group).collect(), documents) > 0.95


def test_documents_are_rebuilt_from_sequences(spark):
    r = random.Random(4)
    documents = [(i, "".join(r.choices("aé語🎈 \n", k=r.choice([0, 1, 5, 16, 70, 300])))) for i in range(600)]
    df = spark.createDataFrame(documents + [(1000, None)], "doc_id long, text string").withColumn("length", F.lit("x"))
    for group_bytes in (500, 1 << 20):
        packed = pack_texts(df.repartition(3, "doc_id"), LENGTHS, group_bytes=group_bytes)
        rows = packed.collect()
        checked(rows, [(i, len((t or "").encode())) for i, t in documents + [(1000, None)]])
        sequences = {s.sequence_id: s.text.encode() for s in sequence_texts(packed).collect()}
        texts = defaultdict(str)
        for piece in sorted(rows, key=lambda p: (p.doc_id, p.piece)):
            held = sequences[piece.sequence_id][piece.position :][: piece.length].decode() if piece.sequence_id else ""
            assert held == (piece.text or "")
            texts[piece.doc_id] += held
        assert texts == dict(documents) | {1000: ""}
        assert [p.text for p in rows if p.doc_id == 1000] == [None]


def test_odd_texts(spark):
    df = spark.createDataFrame([(1, "same"), (1, "same"), (None, "no id"), (2, "")], "doc_id int, text string")
    assert sorted((str(p.doc_id), p.text, p.sequence_id is None) for p in pack_texts(df).collect()) == [
        ("1", "same", False), ("1", "same", False), ("2", "", True), ("None", "no id", False)
    ]
    assert pack_texts(df.limit(0)).collect() == []
    with pytest.raises(ValueError):
        pack_texts(df, (2, 3))


def test_lengths_are_chosen_jointly():
    # One sequence of 64 costs more than three of 16 here, and less where long ones are cheap.
    assert pack_sizes([16, 16, 16], LENGTHS, [16, 32, 64])[1] == [16, 16, 16]
    assert pack_sizes([16, 16, 16], LENGTHS, [30, 40, 50])[1] == [64]
    # The length changes from one opening to the next: no smallest length for all of them costs under 154 here.
    assert pack_sizes([32, 32, 16, 8], LENGTHS, [10, 76, 78])[1] == [64, 16, 16]


def test_last_sequences_are_cut_down_to_their_contents():
    assert pack_sizes([60, 10], LENGTHS, [16, 32, 64])[1] == [64, 16]


def test_cost_is_close_to_the_least_possible():
    r = random.Random(2)

    def least(sizes, rooms) -> float:
        if not sizes:
            return sum(min(n for n in LENGTHS if n >= 64 - room) for room in rooms)
        tried = [least(sizes[1:], [*rooms[:i], room - sizes[0], *rooms[i + 1 :]]) for i, room in enumerate(rooms) if room >= sizes[0]]
        return min(tried + [least(sizes[1:], [*rooms, 64 - sizes[0]])])

    for _ in range(30):
        sizes = sorted((r.randint(1, 50) for _ in range(6)), reverse=True)
        assert sum(pack_sizes(sizes, LENGTHS, LENGTHS)[1]) <= 1.35 * least(sizes, [])


def test_odd_rows_and_empty_tables(spark):
    df = spark.createDataFrame([(1, None, "x"), (2, 0, "x"), (3, 5, "x"), (3, 5, "x"), (None, 7, None), (4, -1, None)], "doc_id long, length int, piece string")
    rows = pack(df, LENGTHS).collect()
    assert sorted((str(r.doc_id), r.length, r.sequence_id is None) for r in rows) == [
        ("1", 0, True), ("2", 0, True), ("3", 5, False), ("3", 5, False), ("4", 0, True), ("None", 7, False)
    ]
    assert pack(df.limit(0), LENGTHS).collect() == []
    with pytest.raises(Exception):
        pack(df, ())
