"""Vectorised work on the UTF-8 bytes of a text column.

Tasks receive texts as Arrow batches. ``annotate`` cuts each batch into
slices of a few megabytes, hands every slice to a numpy function as one byte
array with document offsets, and attaches what it returns. Memory therefore
follows the slice size, or the longest single text, and not the batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

#: True for the ASCII white space bytes 0x20 and 0x09 to 0x0D.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: True for ASCII letters and for every byte of a non-ASCII character.
IS_LETTER = np.zeros(256, dtype=bool)
IS_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: Maps A-Z to a-z and leaves other bytes alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: int, count: int, step: int = 1) -> np.ndarray:
    """base^0, base^step, base^(2 step), ... modulo 2^64."""
    p = np.full(count, pow(base, step, 1 << 64), dtype=np.uint64)
    p[:1] = 1
    return np.multiply.accumulate(p)


class SpanHasher:
    """64-bit hashes of any byte ranges of one array, from one prefix sum."""

    BLOCK = 4096

    def __init__(self, data: np.ndarray):
        blocks = len(data) // self.BLOCK + 1
        weights = (_powers(_BASE, blocks, self.BLOCK)[:, None] * _powers(_BASE, self.BLOCK)).reshape(-1)[: len(data)]
        weights *= data.astype(np.uint64) + np.uint64(1)
        self._prefix = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(weights, out=self._prefix[1:])
        self._far, self._near = _powers(_BASE_INVERSE, blocks, self.BLOCK), _powers(_BASE_INVERSE, self.BLOCK)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """One hash for each range; equal bytes hash alike wherever they stand."""
        shift = self._far[start // self.BLOCK] * self._near[start % self.BLOCK]
        return mix((self._prefix[end] - self._prefix[start]) * shift)


class Texts:
    """The texts of one slice: all bytes in ``data``, text i at ``offsets[i]:offsets[i + 1]``.

    A NULL text reads as an empty one.
    """

    def __init__(self, column: pa.Array):
        if column.null_count:
            column = column.fill_null("")
        width = np.int64 if pa.types.is_large_string(column.type) else np.int32
        _, offsets, data = column.buffers()
        at = np.frombuffer(offsets, dtype=width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
        whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
        self.data = whole[at[0] : at[-1]]
        self.offsets = at - at[0]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Maximal runs of True bytes within a text.

        Returns their starts, their ends, and for each text the index of its
        first run (with the number of runs appended).
        """
        before = np.empty_like(inside)
        before[:1] = False
        before[1:] = inside[:-1]
        after = np.empty_like(inside)
        after[-1:] = False
        after[:-1] = inside[1:]
        starts, ends = self.offsets[:-1], self.offsets[1:]
        filled = ends > starts
        before[starts[filled]] = False
        after[ends[filled] - 1] = False
        start = np.flatnonzero(inside & ~before)
        end = np.flatnonzero(inside & ~after) + 1
        return start, end, np.searchsorted(start, self.offsets)

    def previous(self, symbols: np.ndarray, back: int, fill: int) -> np.ndarray:
        """The symbol ``back`` positions earlier in the same text, ``fill`` before its start."""
        out = np.full_like(symbols, fill)
        out[back:] = symbols[:-back]
        for j in range(back):
            at = self.offsets[:-1] + j
            out[at[at < self.offsets[1:]]] = fill
        return out


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over the index ranges that ``first`` bounds."""
    total = np.zeros(len(values) + 1, dtype=np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def owners(first: np.ndarray) -> np.ndarray:
    """For each element of the ranges in ``first``, the number of its range."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two flags for each key: it equals an earlier one; it occurs more than once."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    earlier = np.zeros(len(keys), dtype=bool)
    earlier[order[1:][same]] = True
    several = earlier.copy()
    several[order[:-1][same]] = True
    return earlier, several


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes of text, or of one longer text."""
    ends = Texts(column).offsets[1:]
    row = 0
    while row < len(ends):
        base = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, base + limit, side="right")))
        yield row, stop
        row = stop


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each value of ``keys`` together, from a partition that is sorted by them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        marks = np.stack([batch[k].to_numpy(zero_copy_only=False) for k in keys])
        cuts = [0, *(np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        for lo, hi in zip(cuts, cuts[1:]):
            part = batch.slice(lo, hi - lo)
            if held and any(held[-1][k][0] != part[k][0] for k in keys):
                yield pa.Table.from_batches(held).combine_chunks()
                held = []
            held.append(part)
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def annotate(
    df: DataFrame,
    compute: Callable[[Texts], dict[str, np.ndarray | pa.Array]],
    fields: str,
    keep: list[str] | None = None,
    text: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """``df`` with the columns that ``compute`` derives from its texts.

    ``fields`` is their schema as a DDL string. ``keep`` names the input
    columns to return, all by default. An input column that has the name of a
    new one is replaced.
    """
    added = T.StructType.fromDDL(fields)
    names = [f.name for f in added]
    kept = [c for c in (df.columns if keep is None else keep) if c not in names]
    source = df.select(*[df[c] for c in kept], df[text].alias("__text"))
    schema = T.StructType([source.schema[c] for c in kept] + list(added))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(len(kept))
            for lo, hi in slices(column, slice_bytes) if batch.num_rows else ():
                new = compute(Texts(column.slice(lo, hi - lo)))
                part = batch.slice(lo, hi - lo)
                arrays = [part.column(i) for i in range(len(kept))]
                arrays += [v if isinstance(v, pa.Array) else pa.array(v) for v in (new[n] for n in names)]
                yield pa.RecordBatch.from_arrays(arrays, names=kept + names)

    return source.mapInArrow(run, schema)
