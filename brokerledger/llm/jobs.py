"""Jobs over the corpus tables of a folder: each takes a session and the folder's path."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerledger.llm import (
    domain_scores,
    exact_search,
    fill_in_middle,
    language_id,
    minhash_duplicates,
    near_duplicates,
    packing,
    piece_codec,
    quality_model,
    quality_rules,
    toxic_spans,
    vector_codes,
)
from brokerledger.llm.labelled import held_out, texts_labelled_good
from brokerledger.plans.store import new_run_dir, write_table

#: The model file that encodes the corpus, in the folder TOKENIZER_DIR.
PIECE_MODEL = "piece_bpe_32k.model"

QUERY_EVERY = 100


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def encode_documents(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """The piece ids of every document, decoded again to show that nothing was lost."""
    model = piece_codec.read_model(model_path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = piece_codec.encode(documents, model, restored="restored")
    return encoded.select("doc_id", "ids", F.size("ids").alias("n_ids"), "restored")


def classify_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality_model.train(documents, read(spark, tables_dir, "labels"))
    scored = quality_model.classify(documents, model, keep=["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def search_embeddings(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k nearest other vectors of every hundredth vector."""
    vectors = exact_search.fixed_point(read(spark, tables_dir, "embeddings"))
    return exact_search.top_k(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0), k)


def apply_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts and a verdict for every document."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    trusted = texts_labelled_good(documents, read(spark, tables_dir, "labels"))
    ratios = quality_rules.log_ratios(quality_rules.ngram_counts(trusted), quality_rules.ngram_counts(documents))
    return quality_rules.apply_rules(documents, ratios, keep=["doc_id"])


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near duplicates it is in."""
    return near_duplicates.near_duplicates(read(spark, tables_dir, "documents"))


def score_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each document reads like those labelled good rather than like the corpus."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    return domain_scores.score(documents, domain_scores.good_documents(read(spark, tables_dir, "labels")), keep=["doc_id"])


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text in training sequences of bytes."""
    return packing.pack_texts(read(spark, tables_dir, "documents"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    found = language_id.identify(documents, language_id.train(documents), keep=["doc_id"])
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def find_toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document and where the offending words stand."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxic_spans.train(documents, read(spark, tables_dir, "labels"))
    found = toxic_spans.find_toxic(documents, model, keep=["doc_id"])
    return found.select("doc_id", held_out().alias("held_out"), "score", "predicted", "spans")


def compress_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A code of four bytes for every vector, and how far the codes are off, also by label."""
    codes = vector_codes.compress(read(spark, tables_dir, "embeddings"), keep=["vec_id", "label"])
    table = write_table(codes.table, f"{new_run_dir(spark, 'vector_codes')}/codes")
    by_label = table.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    return table.join(by_label, F.col("label").eqNullSafe(F.col("of")), "left").select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.lower(F.concat(*[F.lpad(F.hex(F.col("codes")[p]), 2, "0") for p in range(vector_codes.PARTS)])).alias("code"),
        "error",
        "label_error",
        F.lit(codes.digest()).alias("codebooks_sha256"),
    )


def transform_for_infilling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document cut and reordered for fill-in-the-middle training, with digests of the result and of the text restored from it."""
    return fill_in_middle.digests(fill_in_middle.transform(read(spark, tables_dir, "documents")))


def group_by_shared_shingles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of each document whose word shingles are mostly those of another, and the one to keep."""
    return minhash_duplicates.near_duplicates(read(spark, tables_dir, "documents"))
