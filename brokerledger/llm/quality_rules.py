"""Quality rules: base counts, then a log-likelihood ratio of hashed n-grams.

Two multinomials over hashed words and word pairs are counted: one over every
document of the corpus, one over a trusted set. A document's score is the mean
log ratio of their probabilities over its n-grams, so its length does not
matter. A fixed threshold decides every document; nothing is sampled, so
equal texts always get equal verdicts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerledger.llm.byte_text import Texts, annotate, mix, slices
from brokerledger.llm.measures import Words, base_counts

BUCKET_BITS = 16

#: Mean log ratio per n-gram, in nats, under which a document is rejected.
MIN_SCORE = -0.2

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

FIELDS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, score double"
)


def _buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs, and the text each is in."""
    pair = np.flatnonzero(words.text[:-1] == words.text[1:])
    pairs = mix(mix(words.hash[pair]) + words.hash[pair + 1])
    hashes = np.concatenate([words.hash, pairs]) >> np.uint64(64 - BUCKET_BITS)
    return hashes.astype(np.int64), np.concatenate([words.text, words.text[pair]])


def ngram_counts(documents: DataFrame, text: str = "text") -> np.ndarray:
    """Counts of hashed n-grams over all documents, as one array of 2^BUCKET_BITS."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
        for batch in batches:
            column = batch.column(0)
            for lo, hi in slices(column) if batch.num_rows else ():
                found, _ = _buckets(Words.of(Texts(column.slice(lo, hi - lo))))
                total += np.bincount(found, minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["bucket", "n"])

    rows = documents.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    table = rows.toArrow()
    out = np.zeros(1 << BUCKET_BITS)
    out[table["bucket"].to_numpy()] = table["n"].to_numpy()
    return out


def log_ratios(trusted: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """log p(trusted) - log p(corpus) of each bucket.

    The trusted counts are smoothed with one pseudo-count in all per bucket,
    spread as the corpus is, so an n-gram that neither set knows scores 0.
    """
    corpus = corpus + 1.0
    p = corpus / corpus.sum()
    prior = len(p) * p
    return np.log((trusted + prior) / (trusted.sum() + prior.sum())) - np.log(p)


def apply_rules(
    documents: DataFrame, ratios: np.ndarray, min_score: float = MIN_SCORE, keep: list[str] | None = None, text: str = "text"
) -> DataFrame:
    """``documents`` with their base counts, n-gram score and verdict.

    A text that is NULL or has no word counts zero everywhere, scores 0 and
    fails the base rules. Rows with equal texts get equal results. A column
    that has the name of a result is replaced.
    """

    def compute(texts: Texts) -> dict[str, np.ndarray]:
        words = Words.of(texts)
        out = base_counts(texts, words)
        bucket, text_of = _buckets(words)
        total = np.bincount(text_of, weights=ratios[bucket], minlength=len(texts))
        score = total / np.maximum(1, np.bincount(text_of, minlength=len(texts)))
        failed = (out["n_words"] < MIN_WORDS) | (100 * out["n_repeat_words"] > MAX_REPEATED_PERCENT * out["n_words"])
        return out | {"base_failed": failed, "kept": ~failed & (score >= min_score), "score": score}

    return annotate(documents, compute, FIELDS, keep, text)
