"""Language identification by prediction by partial matching.

For each language a tree of byte contexts up to three bytes long is counted
from labelled documents. The code length of a byte is read from the longest
context the tree has seen; a byte that is new there costs an escape and is
coded in the next shorter context, without the bytes already ruled out. The
counts stay frozen while scoring, so a text's code length is exact and does
not depend on other texts. The language with the shortest code wins.

Text is lower-cased, and every byte that is no letter reads as one separator.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerledger.llm.byte_text import IS_LETTER, Texts, annotate, per_text
from brokerledger.llm.labelled import sample_by_class

#: Documents to learn from, at most about so many of each language.
PER_LANGUAGE = 600

ORDER = 3
UNDETERMINED = "und"

#: A text is in none of the languages if each letter takes so many times the
#: bits that it would take if all symbols were equally likely.
STRANGE = 2.0


@dataclass
class ContextTrees:
    """Code lengths in bits of each symbol after each known context, for every language.

    ``symbol`` maps a byte to its symbol (0: separator, 1: never seen in
    training). ``row`` maps three symbols to a row of ``bits``, that of the
    longest context seen.
    """

    languages: list[str]
    symbol: np.ndarray
    row: np.ndarray
    bits: np.ndarray

    @property
    def size(self) -> int:
        return self.bits.shape[1]

    @property
    def most_bits(self) -> float:
        """The code length per letter up to which a text can be in one of the languages."""
        return STRANGE * float(np.log2(self.size))


def _lower(column: pa.Array) -> Texts:
    return Texts(pc.utf8_lower(column))


def _contexts(texts: Texts, symbol: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The symbol of each byte and the number of the three-symbol context before it."""
    symbols = symbol[texts.data].astype(np.int64)
    context = np.zeros(len(symbols), dtype=np.int64)
    for back in range(ORDER, 0, -1):
        context = context * size + texts.previous(symbols, back, 0)
    return symbols, context


def _escape(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities after one context each row, given those after the context one shorter."""
    n, distinct = counts.sum(axis=1, keepdims=True), (counts > 0).sum(axis=1, keepdims=True)
    ruled_out = np.where(counts > 0, shorter, 0).sum(axis=1, keepdims=True)
    rest = shorter / np.maximum(1 - ruled_out, 1e-9)
    share = distinct / np.maximum(n + distinct, 1)
    full = distinct == counts.shape[1]
    seen = counts / np.maximum(np.where(full, n, n + distinct), 1)
    return np.where(n == 0, shorter, np.where(counts > 0, seen, share * rest))


def fit(texts: list[str], languages: list[str]) -> ContextTrees:
    """Count the context trees of each language."""
    names = sorted(set(languages))
    column = pa.array(texts, type=pa.string())
    data = _lower(column).data if texts else np.empty(0, dtype=np.uint8)
    used = np.flatnonzero((np.bincount(data, minlength=256) > 0) & IS_LETTER)
    symbol = np.where(IS_LETTER, 1, 0)
    symbol[used] = np.arange(2, len(used) + 2)
    size = len(used) + 2

    grams = {}
    for name in names:
        own = _lower(pa.array([t for t, l in zip(texts, languages) if l == name], type=pa.string()))
        symbols, context = _contexts(own, symbol, size)
        grams[name] = np.unique(context * size + symbols, return_counts=True)
    known = np.unique(np.concatenate([g // size for g, _ in grams.values()])) if names else np.empty(0, dtype=np.int64)
    row = np.tile(np.arange(size**2), size)
    row[known] = size**2 + np.arange(len(known))
    bits = np.zeros((size**2 + len(known), size, len(names)), dtype=np.float32)
    for k, name in enumerate(names):
        gram, count = grams[name]
        third = np.zeros((len(known), size))
        third[np.searchsorted(known, gram // size), gram % size] = count
        second = np.zeros((size**2, size))
        np.add.at(second, ((gram // size) % size**2, gram % size), count)
        first = second.reshape(size, size, size).sum(axis=0)
        p = _escape(first.sum(axis=0, keepdims=True), np.full((1, size), 1 / size))
        p = _escape(first, np.repeat(p, size, axis=0))
        p = _escape(second, np.tile(p, (size, 1)))
        p = np.concatenate([p, _escape(third, p[known % size**2])])
        bits[:, :, k] = -np.log2(np.maximum(p, 1e-12))
    return ContextTrees(names, symbol, row, bits)


def train(documents: DataFrame, per_language: int = PER_LANGUAGE) -> ContextTrees:
    """Fit on about ``per_language`` documents of each language outside the held-out fifth."""
    rows = sample_by_class(documents.select("doc_id", "text", "lang"), "lang", per_language)
    table = rows.where(F.col("text").isNotNull()).toPandas().sort_values(["doc_id", "text", "lang"])
    return fit(table["text"].tolist(), table["lang"].tolist())


def identify(
    documents: DataFrame, trees: ContextTrees, keep: list[str] | None = None, text: str = "text"
) -> DataFrame:
    """``documents`` with ``lang_pred``, ``score`` and ``letter_bits``.

    ``score`` is the language's share of belief from 0 to 1, ``letter_bits``
    the text's code length in that language per byte of its letters. Other
    scripts, random letters and a few letters among signs make it long.

    A text that is NULL or has no letter is ``und`` with score 0 and no
    ``letter_bits``. Where no language was learnt every text is ``und`` with
    score 0, and ``letter_bits`` is 0 for those with letters. Ties go to the first language by name.
    Columns named like the results are replaced.
    """

    def compute(texts: Texts) -> dict[str, np.ndarray | pa.Array]:
        n = len(texts)
        if not trees.languages:
            return {"lang_pred": pa.array([UNDETERMINED] * n), "score": np.zeros(n), "letter_bits": np.zeros(n)}
        symbols, context = _contexts(texts, trees.symbol, trees.size)
        cell = trees.row[context] * trees.size + symbols
        flat = trees.bits.reshape(-1, len(trees.languages))
        bits = np.column_stack([per_text(flat[:, k][cell].astype(np.float64), texts.offsets) for k in range(len(trees.languages))])
        best = bits.argmin(axis=1)
        belief = 1 / np.exp2(np.minimum(0, bits.min(axis=1, keepdims=True) - bits)).sum(axis=1)
        letter_bits = bits.min(axis=1) / np.maximum(1, per_text(symbols > 0, texts.offsets))
        return {"lang_pred": pa.array([trees.languages[b] for b in best]), "score": belief, "letter_bits": letter_bits}

    lowered = documents.withColumn("__lower", F.lower(text)).withColumn("__letter", F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))
    kept = [c for c in (documents.columns if keep is None else keep) if c not in ("lang_pred", "score", "letter_bits")]
    found = annotate(lowered, compute, "lang_pred string, score double, letter_bits double", [*kept, "__letter"], "__lower")
    return found.select(
        *kept,
        F.when(F.col("__letter"), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("__letter"), F.col("score")).otherwise(0.0).alias("score"),
        F.when(F.col("__letter"), F.col("letter_bits")).alias("letter_bits"),
    )
