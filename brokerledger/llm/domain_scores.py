"""Language-model scoring by cross-entropy difference.

Two models over words and pairs of adjacent words share one vocabulary, taken
from the whole corpus: a target model counted from documents one wants more
of, and a background model counted from every document. A document's score is
the mean over its n-grams of the target model's loss less the background
model's; the lower, the more it reads like the target.

The vocabulary grows with the corpus and is never in one place. The corpus is
cut into slices. Each slice sends its distinct n-grams, sorted and packed, to
the tasks that own their ranges; these add up the counts of all slices and
send them back in the same order. A slice then scores its own documents. So an
n-gram travels once per slice and not once per document, and takes a few bytes
where slices are large beside the number of ranges.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brokerledger.llm.byte_text import Texts, groups, mix
from brokerledger.llm.labelled import held_out
from brokerledger.llm.measures import Words
from brokerledger.plans.store import new_run_dir, write_table

#: Text that makes up one slice, and whose n-grams make up one range.
SLICE_BYTES = 6 << 20

#: N-grams are told apart by hashes of so many bits.
HASH_BITS = 48

RESULTS = "n_tokens long, target_loss double, background_loss double, score double"


def _grams(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and word pairs, the text each is in, and the number of words of each text."""
    words = Words.of(texts)
    pair = np.flatnonzero(words.text[:-1] == words.text[1:])
    pairs = mix(mix(words.hash[pair]) + words.hash[pair + 1])
    grams = np.concatenate([words.hash, pairs]) >> np.uint64(64 - HASH_BITS)
    return grams, np.concatenate([words.text, words.text[pair]]), np.diff(words.first)


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers in few bytes if most are small: all lowest bytes first, then all second ones, and so on."""
    return zlib.compress(np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(packed), dtype=np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").reshape(-1)


def _slice_grams(group: pa.Table) -> tuple[Texts, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts of a slice, its distinct n-grams, which of these each n-gram is and its text, and the texts' words."""
    texts = Texts(group["text"].combine_chunks() if group["text"].num_chunks != 1 else group["text"].chunk(0))
    grams, of, n_words = _grams(texts)
    distinct, which = np.unique(grams, return_inverse=True)
    return texts, distinct, which, of, n_words


def _send(ranges: int):
    """Each slice's distinct n-grams with their counts, and counts in target documents, by range."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, ["slice"]):
            chosen = group.filter(group["wanted"])["doc_id"].combine_chunks()
            documents = group.filter(pc.invert(group["wanted"]))
            _, grams, which, of, _ = _slice_grams(documents)
            target = pc.is_in(documents["doc_id"], value_set=chosen).to_numpy()
            counts = [np.bincount(which, minlength=len(grams)), np.bincount(which[target[of]], minlength=len(grams))]
            at = (grams >> np.uint64(HASH_BITS - 32)) * np.uint64(ranges) >> np.uint64(32)
            cuts = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1], [True]])) if len(at) else []
            for lo, hi in zip(cuts, cuts[1:]):
                sent = [np.diff(grams[lo:hi], prepend=np.uint64(0)), *(c[lo:hi] for c in counts)]
                row = {"range": int(at[lo]), "slice": group["slice"][0].as_py(), "packed": [pack(x) for x in sent]}
                yield pa.RecordBatch.from_pylist([row], _SENT)

    return run


_SENT = pa.schema([("range", pa.int64()), ("slice", pa.int64()), ("packed", pa.list_(pa.binary()))])
_TOTALS = ["total", "total_wanted", "entries", "rare", "rare_wanted"]
_BACK = pa.schema([("slice", pa.int64()), ("range", pa.int64()), ("packed", pa.list_(pa.binary())), *((c, pa.int64()) for c in _TOTALS)])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each slice the corpus counts of the n-grams it sent, in its order; and sums over the range."""
    for group in groups(batches, ["range"]):
        sent = [[unpack(x) for x in row] for row in group["packed"].to_pylist()]
        grams = np.concatenate([np.cumsum(s[0], dtype=np.uint64) for s in sent])
        distinct, which = np.unique(grams, return_inverse=True)
        # Sums of whole numbers are exact in a double.
        n, wanted = (np.bincount(which, np.concatenate([s[i] for s in sent]), len(distinct)).astype(np.int64) for i in (1, 2))
        rare = n == 1
        sums = [n.sum(), wanted.sum(), np.count_nonzero(~rare), n[rare].sum(), wanted[rare].sum()]
        ends = np.cumsum([0, *(len(s[0]) for s in sent)])
        for row, (slice_id, lo, hi) in enumerate(zip(group["slice"].to_pylist(), ends, ends[1:])):
            back = {"slice": slice_id, "range": group["range"][0].as_py(), "packed": [pack(x[which[lo:hi]]) for x in (n, wanted)]}
            yield pa.RecordBatch.from_pylist([back | {c: int(x) if not row else 0 for c, x in zip(_TOTALS, sums)}], _BACK)


@dataclass
class Losses:
    """Losses in nats of the target and the background model for n-grams of given counts.

    The background has one pseudo-count for each entry of the vocabulary, and
    the target as many in all, spread as the background is. N-grams that occur
    once in the corpus tell nothing about other documents and are one entry.
    """

    total: int
    total_wanted: int
    entries: int
    rare: int
    rare_wanted: int

    def of(self, n: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        entries = self.entries + 1.0
        once = n == 1
        p = (np.where(once, self.rare, n) + 1) / (self.total + entries)
        target = (np.where(once, self.rare_wanted, wanted) + p * entries) / (self.total_wanted + entries)
        return -np.log(target), -np.log(p)


def _score(losses: Losses, kept: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, ["slice"]):
            is_document = pc.is_null(group["range"])
            documents = group.filter(is_document)
            back = group.filter(pc.invert(is_document))["packed"].to_pylist()
            texts, _, which, of, n_words = _slice_grams(documents)
            n, wanted = (np.concatenate([np.empty(0, dtype=np.uint64), *(unpack(b[i]) for b in back)]) for i in (0, 1))
            size = np.maximum(np.bincount(of, minlength=len(texts)), 1)
            means = [np.bincount(of, loss[which], len(texts)) / size for loss in losses.of(n, wanted)]
            results = [n_words.astype(np.int64), *means, means[0] - means[1]]
            columns = [documents["kept"].combine_chunks().field(i) for i in range(len(kept))] if kept else []
            names = [*kept, *(f.split()[0] for f in RESULTS.split(", "))]
            yield from pa.table([*columns, *map(pa.array, results)], names=names).to_batches()

    return run


def score(documents: DataFrame, target: DataFrame, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """``documents`` with their number of words, both mean losses and the difference.

    ``target`` has the ``doc_id`` of each document to count for the target
    model; the background model is counted from all. A NULL text or one
    without words has no tokens and scores 0. Equal texts get equal scores.
    ``keep`` names the columns to return, all by default; those named like the
    results are replaced.
    """
    spark = documents.sparkSession
    names = [f.name for f in T.StructType.fromDDL(RESULTS)]
    kept = [c for c in (documents.columns if keep is None else keep) if c not in names]
    parts = (documents.agg(F.sum(F.octet_length(text))).first()[0] or 0) // SLICE_BYTES + 1

    def slice_of(key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(parts)).alias("slice")

    doc_id = F.col("doc_id").cast("long")
    # Rows without an id are spread by their text; no target names them.
    own = slice_of(F.coalesce(doc_id, F.xxhash64(text)))
    rows = documents.select(own, doc_id.alias("doc_id"), F.col(text).alias("text"), F.lit(False).alias("wanted"))
    key = target.select(F.col("doc_id").cast("long").alias("doc_id")).where("doc_id IS NOT NULL")
    chosen = key.select(slice_of(F.col("doc_id")), "doc_id", F.lit(None).cast("string").alias("text"), F.lit(True).alias("wanted"))
    met = rows.unionByName(chosen).repartition("slice").sortWithinPartitions("slice")
    sent = met.mapInArrow(_send(parts), "range long, slice long, packed array<binary>")
    back = sent.repartition("range").sortWithinPartitions("range").mapInArrow(
        _add_up, "slice long, range long, packed array<binary>, " + ", ".join(f"{c} long" for c in _TOTALS)
    )
    counts = write_table(back, f"{new_run_dir(spark, 'domain_scores')}/counts")
    losses = Losses(*(x or 0 for x in counts.agg(*[F.sum(c) for c in _TOTALS]).first()))

    given = F.struct(*[F.col(c) for c in kept]) if kept else F.lit(None).cast("string")
    texts = documents.select(own, given.alias("kept"), F.col(text).alias("text"))
    both = texts.unionByName(counts.select("slice", "range", "packed"), allowMissingColumns=True)
    schema = T.StructType([documents.schema[c] for c in kept] + list(T.StructType.fromDDL(RESULTS)))
    return both.repartition("slice").sortWithinPartitions("slice", "range").mapInArrow(_score(losses, kept), schema)


def good_documents(labels: DataFrame, label: str = "quality") -> DataFrame:
    """``doc_id`` of every document whose ``label`` is 1, but for those held out."""
    return labels.where((F.col(label) == 1) & ~held_out()).select("doc_id")
