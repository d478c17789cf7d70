"""Near duplicates by SimHash fingerprints, found through a Golay code.

The binary Golay code puts every 23-bit word within distance 3 of exactly one
codeword. Taking as keys all codewords within distance 4 of a word, one to six
of them, any two words that differ in at most two bits share a key. A 64-bit
fingerprint is cut into three segments of at most 23 bits. Of up to four
differing bits at most one segment can hold more than two, so the other two
segments share their keys: a key is made of the codewords of two segments.
Fingerprints that meet under a key are compared bit by bit.

Equal fingerprints are one node, so copies are never paired, and a crowd of
close fingerprints under one key is linked by a spanning tree.

Fingerprints of short texts have few bits set, so very many can share a key.
Such a key is split: the 64 bits are cut into six blocks, of which four
differing bits leave two untouched, so every two blocks and their contents make
a narrower key of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerledger.llm.byte_text import LOWER
from brokerledger.llm.components import connected_components
from brokerledger.plans.store import new_run_dir, write_table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42

SEGMENTS = ((0, 23), (23, 21), (44, 20))
PAIRS = ((0, 1), (0, 2), (1, 2))

#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, which generates the Golay code.
GENERATOR = 0b101011100011

#: Groups from this size on are linked by searching outwards from one member.
CROWD = 12

#: Keys with so many fingerprints or more are split over narrower ones.
CROWDED_KEY = 10_000

#: First bit and size of the blocks that narrower keys are made of, and bits to number them by.
BLOCKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))
NARROW_BITS = 26

_FOLD = bytes(LOWER)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles; 0 for a text without words.

    A bit is set if it is set in more than half of the shingles' hashes.
    """
    words = (text or "").encode().translate(_FOLD).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    width = min(shingle_words, len(words))
    starts = np.concatenate([[0], ends[: len(words) - width]]).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], SEED) for s, e in zip(starts, (ends[width - 1 :] - 1).tolist())], dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], names=[doc_id, "bits"])

    source = documents.select(F.col(doc_id).cast("long").alias(doc_id), text)
    return source.mapInArrow(run, f"`{doc_id}` long, bits long")


@lru_cache(maxsize=1)
def _golay() -> tuple[np.ndarray, np.ndarray]:
    """The remainder of every 23-bit word, and the error pattern each remainder stands for."""
    remainder = np.zeros(1, dtype=np.uint16)
    unit = 1
    for _ in range(23):
        remainder = np.concatenate([remainder, remainder ^ np.uint16(unit)])
        unit <<= 1
        if unit >> 11:
            unit ^= GENERATOR
    single = 1 << np.arange(23)
    double = np.bitwise_or.outer(single, single).reshape(-1)
    errors = np.unique(np.concatenate([[0], np.bitwise_or.outer(double, single).reshape(-1)]))
    pattern = np.zeros(1 << 11, dtype=np.int64)
    pattern[remainder[errors]] = errors
    return remainder, pattern


def segment_keys(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The codewords within distance 4 of each 23-bit word, as 12-bit numbers (words x 6), and which of them count."""
    remainder, pattern = _golay()
    near = words[:, None] ^ np.concatenate([[0], 1 << np.arange(23)])
    codes = np.sort((near ^ pattern[remainder[near]]) >> 11, axis=1)
    new = np.ones(codes.shape, dtype=bool)
    new[:, 1:] = codes[:, 1:] != codes[:, :-1]
    place = np.cumsum(new, axis=1) - 1
    keys, used = np.zeros((len(words), 6), dtype=np.int64), np.zeros((len(words), 6), dtype=bool)
    row = np.nonzero(new)[0]
    keys[row, place[new]] = codes[new]
    used[row, place[new]] = True
    return keys, used


def fingerprint_keys(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All keys of each fingerprint: the keys, and the number of the fingerprint each belongs to."""
    unsigned = bits.view(np.uint64)
    cut = [((unsigned >> np.uint64(at)) & np.uint64((1 << size) - 1)).astype(np.int64) for at, size in SEGMENTS]
    found = [segment_keys(c) for c in cut]
    keys, owner = [], []
    for number, (a, b) in enumerate(PAIRS):
        both = (number << 24) | (found[a][0][:, :, None] << 12) | found[b][0][:, None, :]
        used = found[a][1][:, :, None] & found[b][1][:, None, :]
        keys.append(both[used])
        owner.append(np.nonzero(used)[0])
    return np.concatenate(keys), np.concatenate(owner)


def crowded_keys(keyed: DataFrame, crowded_key: int = CROWDED_KEY) -> np.ndarray:
    """One bit for every possible key, set if at least ``crowded_key`` rows have it: 6 MB whatever the input."""
    crowded = keyed.groupBy("key").count().where(F.col("count") >= crowded_key).select((F.col("key") + 1).alias("place"))
    maps = crowded.groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("marks")
    )
    marks = np.zeros((len(PAIRS) << 9, 1 << 12), dtype=np.uint8)
    for found in maps.toLocalIterator():
        marks[found["bucket"] - 1] = np.frombuffer(found["marks"], dtype=np.uint8)
    return marks.reshape(-1)


def split_crowded(keys: np.ndarray, bits: np.ndarray, crowded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys and their fingerprints, with each crowded key replaced by the narrower ones of its fingerprint."""
    hot = (crowded[keys >> 3] >> (keys & 7) & 1).astype(bool)
    wide, members = keys[hot] << NARROW_BITS, bits[hot]
    split = [keys[~hot] << NARROW_BITS]
    for number, ((a, size_a), (b, size_b)) in enumerate(combinations(BLOCKS, 2), 1):
        both = ((members >> a) & ((1 << size_a) - 1)) << size_b | ((members >> b) & ((1 << size_b) - 1))
        split.append(wide | number << 22 | both)
    return np.concatenate(split), np.concatenate([bits[~hot]] + [members] * (len(split) - 1))


def _distance(left: np.ndarray, right: np.ndarray | np.int64) -> np.ndarray:
    """Differing bits. They are counted unsigned: of a negative number numpy counts the absolute value."""
    return np.bitwise_count((left ^ right).view(np.uint64))


def _crowd_links(bits: np.ndarray, max_bits: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that join what is connected in one group, one per member reached."""
    left, right = [], []
    waiting = bits
    while len(waiting):
        edge, waiting = [waiting[0]], waiting[1:]
        while edge and len(waiting):
            node = edge.pop()
            close = _distance(waiting, node) <= max_bits
            reached = waiting[close]
            if len(reached):
                waiting = waiting[~close]
                left.append(np.full(len(reached), node))
                right.append(reached)
                edge.extend(reached)
    return left, right


def group_links(keys: np.ndarray, bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints that share a key and are close; rows are sorted by key."""
    left, right = [bits[:0]], [bits[:0]]
    begin = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    size = np.diff(np.append(begin, len(keys)))
    for b, n in zip(begin[size >= CROWD].tolist(), size[size >= CROWD].tolist()):
        l, r = _crowd_links(bits[b : b + n], max_bits)
        left += l
        right += r
    small = np.repeat(size < CROWD, size)
    keys, bits = keys[small], bits[small]
    for apart in range(1, CROWD):
        same = np.flatnonzero(keys[apart:] == keys[:-apart])
        if not len(same):
            break
        close = same[_distance(bits[same], bits[same + apart]) <= max_bits]
        left.append(bits[close])
        right.append(bits[close + apart])
    return np.concatenate(left), np.concatenate(right)


def links(nodes: DataFrame, max_bits: int = MAX_BITS, crowded_key: int = CROWDED_KEY) -> DataFrame:
    """Links ``u``, ``v`` that connect all distinct ``bits`` within ``max_bits`` of each other."""
    if not 0 <= max_bits <= 4:
        raise ValueError("the keys find fingerprints that differ in four bits at most")

    def spread(batches: Iterator[pa.RecordBatch], crowded: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column(0).to_numpy(zero_copy_only=False)
            for at in range(0, len(bits), 4096):
                keys, owner = fingerprint_keys(bits[at : at + 4096])
                members = bits[at : at + 4096][owner]
                if crowded is not None:
                    keys, members = split_crowded(keys, members, crowded)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(members)], names=["key", "bits"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[np.ndarray, np.ndarray]] = []

        def linked(last: bool) -> pa.RecordBatch | None:
            keys, bits = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
            whole = len(keys) if last else int(np.searchsorted(keys, keys[-1]))
            parts[:] = [(keys[whole:], bits[whole:])]
            if not whole:
                return None
            u, v = group_links(keys[:whole], bits[:whole], max_bits)
            found = np.unique(np.stack([np.minimum(u, v), np.maximum(u, v)]), axis=1) if len(u) else np.stack([u, v])
            return pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], names=["u", "v"])

        rows = 0
        for batch in batches:
            if batch.num_rows:
                parts.append(tuple(batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1)))
                rows += batch.num_rows
            if rows >= 500_000:
                rows = 0
                out = linked(False)
                if out is not None:
                    yield out
        if parts:
            out = linked(True)
            if out is not None:
                yield out

    # A fingerprint is small but has some 85 keys, so the tasks that make them must not be merged by its size.
    tasks = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = nodes.select("bits").repartition(tasks, "bits").distinct()
    crowded = nodes.sparkSession.sparkContext.broadcast(crowded_keys(distinct.mapInArrow(spread, "key long, bits long"), crowded_key))
    keyed = distinct.mapInArrow(lambda batches: spread(batches, crowded.value), "key long, bits long")
    met = keyed.repartition("key").sortWithinPartitions("key", "bits").mapInArrow(meet, "u long, v long")
    return met.distinct()


def _least_of_groups(marked: DataFrame, value: str, max_bits: int, folder: str) -> DataFrame:
    """``bits`` of each fingerprint in ``marked`` and ``least``, the smallest ``value`` in its group."""
    nodes = write_table(marked.groupBy("bits").agg(F.min(value).alias("least")), f"{folder}/nodes")
    parts = connected_components(links(nodes, max_bits))
    joined = nodes.join(parts.withColumnRenamed("node", "bits"), "bits", "left").withColumn(
        "component", F.coalesce("component", "bits")
    )
    least = joined.groupBy("component").agg(F.min("least").alias("least"))
    return joined.drop("least").join(least, "component").select("bits", "least")


def near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, text: str = "text"
) -> DataFrame:
    """doc_id, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents are linked where their fingerprints differ in at most
    ``max_bits`` bits; ``component_id`` is the smallest doc_id that a chain of
    links reaches, itself included, and NULL if they all lack one. Texts that are NULL or have no word share
    the fingerprint zero and are linked like any other. Rows that repeat a
    doc_id come out as often as they went in. Other columns are not returned.
    """
    folder = new_run_dir(documents.sparkSession, "near_duplicates")
    marked = write_table(fingerprints(documents, shingle_words, text), f"{folder}/fingerprints")
    known = _least_of_groups(marked, "doc_id", max_bits, folder).withColumnRenamed("least", "component_id")
    return marked.join(known, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each group of near duplicates, that with the smallest doc_id, with all its columns.

    A row without a doc_id is kept only if its whole group has none. Of rows
    that repeat a doc_id in one group a single one stays. The rows are written
    with a number each, so that both reads of them agree on it.
    """
    folder = new_run_dir(documents.sparkSession, "near_duplicates")
    rows = write_table(documents.withColumn("__row", F.monotonically_increasing_id()), f"{folder}/rows")
    marked = write_table(fingerprints(rows, shingle_words, doc_id="__row"), f"{folder}/fingerprints")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__row").alias("place")
    placed = marked.join(rows.select("doc_id", "__row"), "__row").select("bits", place)
    first = _least_of_groups(placed, "place", max_bits, folder).select("least.__row").distinct()
    return rows.join(first, "__row", "left_semi").select(*documents.columns)
