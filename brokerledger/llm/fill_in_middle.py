"""Fill-in-the-middle transformation of training texts.

A text is cut at two line ends into prefix, middle and suffix, and written in
an order that puts the middle last, each part behind a mark of its own. A
model trained on such texts learns to fill gaps.

Texts travel as pieces of whole lines, keyed by document and by their place in
the output. One shuffle deals the pieces out by document and sorts them, so a
task reads each output as a stream, however long it is. To restore the texts
the same tasks read the marks and sort the pieces back; nothing is shuffled
again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What stands before prefix, middle and suffix.
MARKS = (b"<P>", b"<M>", b"<S>")

#: The parts in the order they are written.
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}

#: Pieces are cut at the first line end after so many bytes.
PIECE_BYTES = 1 << 16

#: Results are sent on once they hold so many bytes or rows.
SEND_BYTES, SEND_ROWS = 4 << 20, 10_000

PIECE = "row long, place long, doc_id long, n long, form string, prefix_chars long, middle_chars long, piece binary"
PIECE_COLUMNS = [c.split()[0] for c in PIECE.split(", ")]


def draws(seed: int, doc_id: int) -> list[int]:
    """Four numbers below 2^32 that depend on the document's id alone."""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).digest()
    return np.frombuffer(digest, dtype=">u4")[:4].tolist()


def line_ends(text: bytes) -> np.ndarray:
    """Where each line ends, its line feed included, with 0 in front."""
    ends = np.flatnonzero(np.frombuffer(text, dtype=np.uint8) == 0x0A) + 1
    last = [len(text)] if text and not text.endswith(b"\n") else []
    return np.concatenate([[0], ends, last]).astype(np.int64)


def _characters(text: bytes) -> int:
    return int(np.count_nonzero((np.frombuffer(text, dtype=np.uint8) & 0xC0) != 0x80))


def _pieces(text: bytes, ends: np.ndarray, first: int, last: int) -> list[bytes]:
    """Lines ``first`` to ``last`` in pieces of whole lines; one empty piece where there are none."""
    start, stop = int(ends[first]), int(ends[last])
    at = np.searchsorted(ends, np.arange(start + PIECE_BYTES, stop, PIECE_BYTES))
    cuts = np.unique(np.concatenate([[start], ends[at], [stop]])).tolist()
    return [text[a:b] for a, b in zip(cuts, cuts[1:])] or [b""]


def cut(doc_id: int | None, text: bytes, seed: int, percent: int, spm_percent: int) -> tuple[tuple, list[bytes]]:
    """Number of lines, form and lengths of prefix and middle; and the pieces in output order."""
    ends = line_ends(text)
    n = len(ends) - 1
    h = draws(seed, doc_id) if doc_id is not None else None
    if h is None or not text or any(m in text for m in MARKS) or h[2] % 100 >= percent:
        return (n, "plain", None, None), _pieces(text, ends, 0, n)
    form = "spm" if h[3] % 100 < spm_percent else "psm"
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    bounds = ((0, a), (a, b), (b, n))
    pieces = []
    for part in ORDERS[form]:
        head, *rest = _pieces(text, ends, *bounds[part])
        pieces += [MARKS[part] + head, *rest]
    return (n, form, *(_characters(text[ends[x] : ends[y]]) for x, y in bounds[:2])), pieces


def _send(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows whose last field is of any length, in batches of bounded size."""

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)

    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1] or b"")
        if size >= SEND_BYTES or len(held) >= SEND_ROWS:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def _documents(batches: Iterable[pa.RecordBatch]) -> Iterator[Iterator[tuple]]:
    """The sorted rows of each document in turn, as a stream."""
    rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
    return (of for _, of in groupby(rows, key=itemgetter(0)))


_TYPES = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}


def _arrow(fields: str) -> pa.Schema:
    return pa.schema([(name, _TYPES[kind]) for name, kind in (f.split() for f in fields.split(", "))])


def transform(
    documents: DataFrame, seed: int = 7, percent: int = 100, spm_percent: int = 50, text: str = "text"
) -> DataFrame:
    """The transformed texts as pieces, in order within each document.

    Of the texts, ``percent`` in a hundred are transformed, and of those
    ``spm_percent`` have the suffix first. A text that is empty or NULL, that
    holds a mark itself or whose row has no doc_id stays as it is, in form
    ``plain``. ``row`` tells the input rows apart, so rows that repeat a doc_id
    are transformed each for itself. Other columns are not returned.

    The input should read the same way each time, as a table does: its rows
    are numbered as they are read.
    """
    schema = _arrow(PIECE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for row, doc_id, content in zip(*batch.columns):
                    row, doc_id = row.as_py(), doc_id.as_py()
                    known, pieces = cut(doc_id, content.as_py() or b"", seed, percent, spm_percent)
                    for place, piece in enumerate(pieces):
                        yield (row, place, doc_id, *known, piece)

        return _send(rows(), schema)

    numbered = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col(text).cast("binary")
    )
    return numbered.mapInArrow(run, PIECE).repartition("row").sortWithinPartitions("row", "place")


def texts(pieces: DataFrame) -> DataFrame:
    """doc_id, form and the whole ``text`` of each document from pieces as ``transform`` returns them."""
    fields = "doc_id long, form string, text binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for of in _documents(batches):
                found = list(of)
                yield found[0][2], found[0][4], b"".join(p[-1] for p in found)

        return _send(rows(), _arrow(fields))

    return pieces.mapInArrow(run, fields).withColumn("text", F.col("text").cast("string"))


def restore(pieces: DataFrame) -> DataFrame:
    """The original texts as pieces, rebuilt from the transformed ones and their form.

    ``place`` then orders the pieces as in the original. ``output_sha256``,
    the digest of the whole transformed text, stands in one piece of each
    document, that written last.
    """
    fields = PIECE.replace("piece", "output_sha256 string, piece")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for of in _documents(batches):
                digest, part, before = hashlib.sha256(), 0, None
                for row, place, *known, piece in of:
                    if before:
                        yield before
                    digest.update(piece)
                    if known[2] != "plain" and piece[:3] in MARKS:
                        part, piece = MARKS.index(piece[:3]), piece[3:]
                    before = (row, part << 40 | place, *known, None, piece)
                yield (*before[:-2], digest.hexdigest(), before[-1])

        return _send(rows(), _arrow(fields))

    return pieces.mapInArrow(run, fields).sortWithinPartitions("row", "place")


def digests(pieces: DataFrame) -> DataFrame:
    """One row per document: its lines, form, lengths, and the digests of the transformed and the restored text."""
    fields = PIECE.removeprefix("row long, place long, ").replace("piece binary", "output_sha256 string, restored_sha256 string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for of in _documents(batches):
                digest, output = hashlib.sha256(), None
                for _, _, *known, sha256, piece in of:
                    digest.update(piece)
                    output = output or sha256
                yield (*known, output, digest.hexdigest())

        return _send(rows(), _arrow(fields))

    return restore(pieces).mapInArrow(run, fields)
