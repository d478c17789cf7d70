"""From raw documents to packed training sequences.

Each stage takes what the one before it kept, written as a table in the shared
folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerledger.llm import language_id, near_duplicates, packing, toxic_spans
from brokerledger.llm.jobs import read
from brokerledger.plans.store import new_run_dir, write_table


def _kept(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], accept: Column) -> DataFrame:
    """The rows of ``docs`` that ``judge`` leaves acceptable, with their own columns only.

    Columns are renamed meanwhile, so none can clash with what ``judge`` adds.
    """
    judged = judge(docs.toDF(*[f"own_{c}" for c in docs.columns])).where(accept)
    return judged.select(*[F.col(f"own_{c}").alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without toxic words."""
    model = toxic_spans.train(docs, read(spark, sf_dir, "labels"))
    return _kept(docs, lambda d: toxic_spans.find_toxic(d, model, text="own_text"), F.col("predicted") == 0)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like one of the languages learnt; where none was, all that have a letter."""
    trees = language_id.train(docs)
    accept = F.col("letter_bits") <= trees.most_bits
    return _kept(docs, lambda d: language_id.identify(d, trees, text="own_text"), accept)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest doc_id."""
    return near_duplicates.keep_one(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's text and its place in training sequences of bytes."""
    return packing.pack_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
