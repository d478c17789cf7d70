"""Quality classifier: a generalised additive model with pairwise interactions.

Each feature of a text is cut into bins. Boosting visits the features in
turns and fits a shallow tree over one feature's bins to what is left to
explain; the trees of a feature add up to one lookup table. Then the strongest
pairs of features get tables of their own in the same way. A score is the
logistic function of the sum of the table entries a text falls in, so every
decision can be read off the tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame

from brokerledger.llm.byte_text import Texts, annotate, per_text, repeats
from brokerledger.llm.labelled import labelled_texts
from brokerledger.llm.measures import Words, within_text, base_counts

#: Labelled documents to learn from, at most about so many of each label.
PER_CLASS = 10_000

FEATURES = [
    "words", "word_length", "symbols", "repeated_lines", "repeated_runs", "distinct", "echoes",
    "capitals", "digits", "marks", "spaces", "lines", "short_words",
]

BINS = 32
PAIR_BINS = 8
ROUNDS = 150
PAIRS = 6
PAIR_ROUNDS = 40
RATE = 0.15
LEAF_PRIOR = 5.0


def _bytes_in(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for lo, hi in ranges:
        table[lo : hi + 1] = True
    return table


_CAPITAL = _bytes_in((0x41, 0x5A))
_DIGIT = _bytes_in((0x30, 0x39))
_MARK = _bytes_in((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))


def features(texts: Texts) -> dict[str, np.ndarray]:
    """The features of each text; all are 0 for a text without words."""
    words = Words.of(texts)
    base = base_counts(texts, words)
    n = np.maximum(1, base["n_words"])
    size = np.maximum(1, np.diff(texts.offsets))
    share = lambda table: per_text(table[texts.data], texts.offsets) / size
    again, _ = repeats(within_text(words.text, words.hash))
    echo = np.zeros(len(words.hash), dtype=bool)
    echo[1:] = (words.hash[1:] == words.hash[:-1]) & (words.text[1:] == words.text[:-1])
    lines = per_text(texts.data == 0x0A, texts.offsets) + 1
    values = [
        np.log2(n), base["word_chars"] / n, base["n_symbols"] / size, base["n_dup_lines"] / lines,
        base["n_repeat_words"] / n, 1 - per_text(again, words.first) / n, per_text(echo, words.first) / n,
        share(_CAPITAL), share(_DIGIT), share(_MARK), 1 - base["word_chars"] / size, lines / n,
        per_text(words.end - words.start == 1, words.first) / n,
    ]
    return {name: np.where(base["n_words"] > 0, v, 0).astype(np.float64) for name, v in zip(FEATURES, values)}


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables; ``pairs`` maps two feature numbers to their joint table."""

    intercept: float
    edges: list[np.ndarray]
    pair_edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(x), self.intercept)
        for j, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[j], x[:, j], side="right")]
        for (i, j), table in self.pairs.items():
            total += table[_bins(x[:, i], self.pair_edges[i]), _bins(x[:, j], self.pair_edges[j])]
        return 1 / (1 + np.exp(-total))


def _bins(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.searchsorted(edges, values, side="right")


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1]))


def _value(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient / (weight + LEAF_PRIOR)


def _best_cut(g: np.ndarray, h: np.ndarray) -> int:
    """The cut of a row of bins that explains most; 0 if none does better than no cut."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gain = left_g * _value(left_g, left_h) + (g.sum() - left_g) * _value(g.sum() - left_g, h.sum() - left_h)
    if not len(gain) or gain.max() <= g.sum() * _value(g.sum(), h.sum()) + 1e-12:
        return 0
    return int(np.argmax(gain)) + 1


def _tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """A tree over bins, given as its value in every bin."""
    cut = _best_cut(g, h) if depth else 0
    if not cut:
        return np.full(len(g), _value(g.sum(), h.sum()))
    return np.concatenate([_tree(g[:cut], h[:cut], depth - 1), _tree(g[cut:], h[cut:], depth - 1)])


def _pair_tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """A tree that cuts the first feature once and then each side by the second, where that explains most."""
    best, most = None, -np.inf
    for cut in range(1, max(2, len(g))):
        out = np.empty_like(g)
        for side in (slice(0, cut), slice(cut, None)):
            out[side] = _tree(g[side].sum(axis=0), h[side].sum(axis=0), 1)
        gain = (out * g - out * out * h / 2).sum()
        if gain > most:
            best, most = out, gain
    return best


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Boost the tables on features ``x`` and labels ``y`` (0 or 1).

    With no rows, or with one label only, the tables are flat and every text
    gets the share of label 1, smoothed.
    """
    rate = (y.sum() + 1) / (len(y) + 2)
    width = x.shape[1]
    edges = [_edges(x[:, j], BINS) if len(x) else np.empty(0) for j in range(width)]
    coarse = [_edges(x[:, j], PAIR_BINS) if len(x) else np.empty(0) for j in range(width)]
    model = AdditiveModel(float(np.log(rate / (1 - rate))), edges, coarse, [np.zeros(len(e) + 1) for e in edges], {})
    if not len(x) or y.min() == y.max():
        return model
    total = np.full(len(x), model.intercept)

    def residual() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    bins = [_bins(x[:, j], edges[j]) for j in range(width)]
    for _ in range(ROUNDS):
        for j in range(width):
            g, h = residual()
            size = len(model.tables[j])
            step = RATE * _tree(np.bincount(bins[j], g, size), np.bincount(bins[j], h, size))
            model.tables[j] += step
            total += step[bins[j]]

    shapes = [len(e) + 1 for e in coarse]
    small = [_bins(x[:, j], coarse[j]) for j in range(width)]

    def joint(i: int, j: int, v: np.ndarray) -> np.ndarray:
        return np.bincount(small[i] * shapes[j] + small[j], v, shapes[i] * shapes[j]).reshape(shapes[i], shapes[j])

    g, h = residual()
    strength = {}
    for i, j in combinations(range(width), 2):
        a, b = joint(i, j, g), joint(i, j, h)
        strength[i, j] = float((a * _value(a, b)).sum())
    for i, j in sorted(strength, key=strength.get, reverse=True)[:PAIRS]:
        model.pairs[i, j] = np.zeros((shapes[i], shapes[j]))
    for _ in range(PAIR_ROUNDS):
        for (i, j), table in model.pairs.items():
            g, h = residual()
            step = RATE * _pair_tree(joint(i, j, g), joint(i, j, h))
            table += step
            total += step[small[i], small[j]]
    return model


def train(documents: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = PER_CLASS) -> AdditiveModel:
    """Fit on about ``per_class`` documents of each label outside the held-out fifth.

    Features are computed where the texts are; only they reach the driver.
    """
    rows = labelled_texts(documents, labels, label, per_class)
    found = annotate(rows, features, ", ".join(f"{f} double" for f in FEATURES), keep=["doc_id", "label"])
    table = found.toPandas().sort_values(["doc_id", "label"])
    return fit(table[FEATURES].to_numpy(dtype=np.float64), table["label"].to_numpy(dtype=np.float64))


def classify(
    documents: DataFrame, model: AdditiveModel, threshold: float = 0.3, keep: list[str] | None = None, text: str = "text"
) -> DataFrame:
    """``documents`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    NULL and empty texts are scored as texts without words. Equal texts get
    equal scores. Columns named like the results are replaced.
    """

    def compute(texts: Texts) -> dict[str, np.ndarray]:
        found = features(texts)
        score = model.score(np.column_stack([found[f] for f in FEATURES]))
        return {"score": score, "predicted": (score >= threshold).astype(np.int32)}

    return annotate(documents, compute, "score double, predicted int", keep, text)
