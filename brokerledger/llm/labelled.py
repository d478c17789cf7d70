"""Choosing labelled documents to learn from.

A fixed fifth of all documents, told by a checksum of their id, is held out
of every fit, so that scores on it measure what a model has learnt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the documents that no model may learn from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def sample_by_class(rows: DataFrame, label: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each label value, all of them where there are fewer.

    Rows are chosen by a hash of ``doc_id``, so a rerun or a recomputed task
    chooses the same ones. Held-out rows and NULL labels are left out.
    """
    usable = rows.where(F.col(label).isNotNull() & ~held_out())
    counts = usable.groupBy(label).count().collect()
    chosen = F.lit(False)
    place = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30))
    for value, count in counts:
        chosen = chosen | ((F.col(label) == F.lit(value)) & (place < F.lit(int((1 << 30) * min(1.0, per_class / count)))))
    return usable.where(chosen)


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """doc_id, text and label of a bounded sample of labelled documents.

    The sampled ids are few by ``per_class``, so they are broadcast and the
    documents are read without a shuffle.
    """
    chosen = sample_by_class(labels.select("doc_id", F.col(label).alias("label")), "label", per_class)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def texts_labelled_good(documents: DataFrame, labels: DataFrame, label: str = "quality") -> DataFrame:
    """doc_id and text of every document whose ``label`` is 1, but for those held out.

    Nothing is sampled. The ids grow with the corpus, so they are never
    broadcast: both sides are shuffled once, and each task keeps its share of
    the ids in a hash table, so that no texts are sorted.
    """
    good = labels.where((F.col(label) == 1) & ~held_out()).select("doc_id").hint("shuffle_hash")
    return documents.select("doc_id", "text").join(good, "doc_id", "left_semi")
