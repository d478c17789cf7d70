"""Packing documents into training sequences of several permitted lengths.

Documents longer than the longest sequence are cut; full pieces fill a
sequence each, and the rest is packed best fit: longest piece first, into the
open sequence it leaves least room in. When none has room a new one is opened.
Which length it gets is decided over all lengths jointly: the pieces are
packed once for every smallest length to open, and once with the length of
least cost for each byte that is left to fill it; each sequence is then cut down to the
shortest permitted length that holds it, and the cheapest outcome is kept.

Texts are packed where they are read, some megabytes at a time, so they are
never shuffled. Where only lengths are known, documents are dealt to groups by
a hash of their id. Either way at most a few sequences per group are less than
full.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTHS = (4096, 8192, 16384)
GROUP_DOCUMENTS = 50_000

#: Texts packed together; a task holds about twice as much.
GROUP_BYTES = 32 << 20

FIELDS = "doc_id long, piece int, start long, length long, sequence_id string, sequence_length int, position int"
TEXT_FIELDS = f"{FIELDS}, text string"


def best_fit(sizes: Sequence[int], open_length: Callable[[int, int], int], longest: int) -> tuple[list[int], list[int]]:
    """The sequence of each piece, pieces given longest first, and how full each sequence gets.

    One bit for every amount of room tells whether a sequence has it, so the
    tightest fit is the lowest bit at or above a piece's size. ``open_length``
    is given the size of a piece and of all from there on.
    """
    unplaced = sum(sizes)
    room: list[list[int]] = [[] for _ in range(longest + 1)]
    rooms, chosen, filled = 0, [], []
    for size in sizes:
        fitting = rooms >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            at = room[left].pop()
            if not room[left]:
                rooms ^= 1 << left
        else:
            left, at = open_length(size, unplaced), len(filled)
            filled.append(0)
        filled[at] += size
        unplaced -= size
        left -= size
        if left:
            room[left].append(at)
            rooms |= 1 << left
        chosen.append(at)
    return chosen, filled


def pack_sizes(sizes: Sequence[int], lengths: Sequence[int], costs: Sequence[float]) -> tuple[list[int], list[int]]:
    """The sequence of each piece (longest first) and the length of each sequence, at the least cost tried."""

    def cheapest(size: int, unplaced: int) -> int:
        return min(zip(lengths, costs), key=lambda kind: (kind[0] < size, kind[1] / min(kind[0], unplaced), -kind[0]))[0]

    def at_least(smallest: int) -> Callable[[int, int], int]:
        return lambda size, _: lengths[max(smallest, bisect_left(lengths, size))]

    best = None
    for open_length in [*map(at_least, range(len(lengths))), cheapest]:
        chosen, filled = best_fit(sizes, open_length, lengths[-1])
        kinds = [bisect_left(lengths, f) for f in filled]
        cost = sum(costs[k] for k in kinds)
        if best is None or cost < best[0]:
            best = cost, chosen, [lengths[k] for k in kinds]
    return best[1], best[2]


def _priced(lengths: Sequence[int], costs: Sequence[float] | None) -> tuple[list[int], list[float]]:
    """The permitted lengths, shortest first, and what each costs."""
    order = sorted(range(len(lengths)), key=lambda i: lengths[i])
    return [int(lengths[i]) for i in order], [float((costs or lengths)[i]) for i in order]


def cut_text(text: bytes, longest: int) -> Iterator[tuple[int, bytes]]:
    """Start and contents of pieces of at most ``longest`` bytes, cut between characters; one piece for an empty text."""
    start = 0
    while True:
        end = start + longest
        while end < len(text) and text[end] & 0xC0 == 0x80:  # inside a character
            end -= 1
        yield start, text[start:end]
        if end >= len(text):
            return
        start = end


def pack_texts(
    documents: DataFrame, lengths: Sequence[int] = LENGTHS, costs: Sequence[float] | None = None, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """The text of every piece of every document and its place in a sequence, all in UTF-8 bytes.

    ``documents`` has doc_id and ``text``. The columns are those of
    :func:`pack` and ``text``; the pieces of a sequence come one after the
    other, and :func:`sequence_texts` joins them. A NULL or empty text comes
    out as one piece without a sequence. Rows that repeat a doc_id are packed
    each for itself. Other columns are not returned.
    """
    permitted, price = _priced(lengths, costs)
    if permitted[0] < 1 or permitted[-1] < 4:
        raise ValueError("the longest sequence must hold any character")

    def packed(pieces: list[tuple], group: str) -> pa.RecordBatch:
        pieces.sort(key=lambda piece: -len(piece[3] or b""))
        sizes = [len(piece[3]) for piece in pieces if piece[3]]
        chosen, kinds = pack_sizes(sizes, permitted, price)
        position, rows = [0] * len(kinds), []
        for (doc_id, number, start, text), size, at in zip(pieces, sizes, chosen):
            rows.append((doc_id, number, start, size, f"{group}-{at}", kinds[at], position[at], text))
            position[at] += size
        rows = [rows[i] for i in np.argsort(chosen, kind="stable")]
        rows += [(doc_id, number, start, 0, None, None, None, text) for doc_id, number, start, text in pieces[len(sizes) :]]
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.binary()]
        columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), types)]
        return pa.RecordBatch.from_arrays([*columns[:-1], columns[-1].cast(pa.string())], names=[f.split()[0] for f in TEXT_FIELDS.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, group, held, size = TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            for doc_id, text in zip(*batch.columns):
                whole = text.as_py()
                for number, (start, piece) in enumerate(cut_text((whole or "").encode(), permitted[-1])):
                    held.append((doc_id.as_py(), number, start, None if whole is None else piece))
                    size += len(piece) + 100
                    if size >= group_bytes:
                        yield packed(held, f"{part}-{group}")
                        group, held, size = group + 1, [], 0
        if held:
            yield packed(held, f"{part}-{group}")

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, TEXT_FIELDS)


def sequence_texts(packed: DataFrame) -> DataFrame:
    """``sequence_id``, ``sequence_length`` and the whole ``text`` of each sequence that :func:`pack_texts` has filled."""
    in_order = F.array_sort(F.collect_list(F.struct("position", "text")))
    return packed.where("sequence_id IS NOT NULL").groupBy("sequence_id", "sequence_length").agg(F.array_join(in_order["text"], "").alias("text"))


def pack(
    documents: DataFrame,
    lengths: Sequence[int] = LENGTHS,
    costs: Sequence[float] | None = None,
    group_documents: int = GROUP_DOCUMENTS,
) -> DataFrame:
    """Where every piece of every document goes.

    ``documents`` has doc_id and ``length``. Returned per piece: doc_id, its
    number, start and length in the document, the sequence and its length, and
    where in the sequence it starts. ``costs`` gives what a sequence of each
    length costs, its length by default. A document with NULL or no length
    comes out as one piece without a sequence. Rows that repeat a doc_id are
    packed each for itself. Other columns are not returned.
    """
    permitted, price = _priced(lengths, costs)
    longest = permitted[-1]
    groups = documents.count() // group_documents + 1

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "length"])
        size = rows["length"].to_numpy(dtype=np.int64)
        pieces = np.maximum(1, -(-size // longest))
        of = np.repeat(np.arange(len(rows)), pieces)
        number = np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        out = pd.DataFrame({"doc_id": rows["doc_id"].to_numpy()[of], "piece": number.astype(np.int32), "start": number * longest})
        out["length"] = np.minimum(longest, size[of] - out["start"])
        out = out.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], kind="stable").reset_index(drop=True)
        filled = int((out["length"] > 0).sum())
        chosen, kinds = pack_sizes(out["length"][:filled].tolist(), permitted, price)
        at = np.array(chosen, dtype=np.int64)
        out["sequence_id"] = [f"{key[0]}-{s}" for s in chosen] + [None] * (len(out) - filled)
        out["sequence_length"] = pd.array([kinds[s] for s in chosen] + [None] * (len(out) - filled), dtype="Int32")
        placed = out["length"][:filled].groupby(at)
        out["position"] = pd.array((placed.cumsum() - out["length"][:filled]).tolist() + [None] * (len(out) - filled), dtype="Int32")
        return out

    sized = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.greatest(F.coalesce(F.col("length").cast("long"), F.lit(0)), F.lit(0)).alias("length"),
        F.pmod(F.xxhash64("doc_id"), F.lit(groups)).alias("group"),
    )
    return sized.groupBy("group").applyInPandas(run, FIELDS)
