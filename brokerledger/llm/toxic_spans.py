"""Toxic spans by a linear-chain conditional random field.

Labels say only whether a document is toxic, so its tokens are labelled
first: words and word beginnings are picked one after another, each time the
one that explains most toxic documents not yet explained, less the clean ones
it occurs in. The random field then learns from the labelled tokens, with
weights for a token's word, for its beginnings, for the word before it and for
the change of tags. Forward-backward gives each token's probability of being
toxic. A document is scored by how many tokens it is expected to have among
those that are likelier toxic than not, and runs of such tokens are its
offending spans.

A token is a run of letters, lower-cased where it is Latin.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from brokerledger.llm.byte_text import IS_LETTER, LOWER, SpanHasher, Texts, annotate, mix, owners, per_text
from brokerledger.llm.labelled import labelled_texts
from brokerledger.llm.near_duplicates import MAX_BITS, fingerprint

#: Labelled documents to learn from, at most about so many of each label.
PER_CLASS = 1_500

#: Lengths in bytes of the word beginnings that serve as features.
BEGINNINGS = (4, 5, 6, 7)

#: What a word or beginning must reach to label tokens: toxic documents that
#: hold it, near copies counted once, and their share among all that hold it.
MIN_PLACES = 6
MIN_PRECISION = 0.85

#: Toxic documents that a further mark must explain which the marks before it
#: do not. An insult that mostly stands beside another explains few alone.
MIN_NEW = 3

#: Clean documents are commoner than in the sample, so each counts as several.
CLEAN_WEIGHT = 5

#: Texts are tagged side by side, so larger slices take fewer steps.
TAG_SLICE_BYTES = 4 << 20

WINDOW = 12
STEPS = 200
RATE = 0.3
PENALTY = 1e-4
TOKEN_THRESHOLD = 0.5


def _folded(data: np.ndarray) -> np.ndarray:
    """Bytes with capitals made small, those of Latin-1 letters too."""
    out = LOWER[data]
    accented = np.zeros(len(data), dtype=bool)
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    out[accented] += 0x20
    return out


@dataclass
class Tokens:
    """The tokens of a slice of texts; ``features`` has the word and its beginnings, 0 where it is too short."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    word: np.ndarray
    kind: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> Tokens:
        start, end, first = texts.runs(IS_LETTER[texts.data])
        hasher = SpanHasher(_folded(texts.data))
        word = hasher.of(start, end)
        _, example, kind = np.unique(word, return_index=True, return_inverse=True)
        s, e = start[example], end[example]
        columns = [word[example]]
        for k in BEGINNINGS:
            longer = e - s > k
            begun = mix(hasher.of(s, np.minimum(s + k, e)) + np.uint64(k))
            columns.append(np.where(longer, begun, np.uint64(0)))
        return cls(start, end, first, word, kind, np.column_stack(columns))


@dataclass
class TagModel:
    """Weights of the random field, as differences between the tags toxic and clean.

    ``known`` holds the sorted hashes of the features with a weight, ``after``
    those for the word before. ``change`` has the weight of clean-toxic,
    toxic-clean and toxic-toxic beside clean-clean. ``document`` is the line
    from the expected number of toxic tokens to a document's log odds.
    """

    bias: float
    known: np.ndarray
    weight: np.ndarray
    after: np.ndarray
    change: np.ndarray
    document: tuple[float, float] = (-20.0, 0.0)


#: Tags nothing; used where there is nothing to learn from.
NO_MODEL = TagModel(-20.0, np.empty(0, np.uint64), np.zeros(1), np.zeros(1), np.zeros(3))


def _look_up(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The place of each key in sorted ``known``, its length for keys it lacks."""
    if not len(known):
        return np.zeros(keys.shape, dtype=np.int64)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, at, len(known))


def originals(texts: list[str], toxic: np.ndarray) -> np.ndarray:
    """For each text the first one with the same label that it is a near copy of, or itself."""
    bits = np.array([fingerprint(t) for t in texts], dtype=np.uint64)
    original = np.full(len(bits), -1)
    for i in range(len(bits)):
        if original[i] < 0:
            near = np.bitwise_count(bits ^ bits[i]) <= MAX_BITS
            original[near & (original < 0) & (toxic == toxic[i])] = i
    return original


def toxic_features(tokens: Tokens, toxic: np.ndarray, original: np.ndarray) -> np.ndarray:
    """Hashes of the words and beginnings that mark toxic documents.

    A feature counts once for each document that holds it, whatever stands
    around it; near copies, told by ``original``, are one document.
    """
    text = owners(tokens.first)
    width = tokens.features.shape[1]
    _, once = np.unique(text * (len(tokens.features) + 1) + tokens.kind, return_index=True)
    feature = tokens.features[tokens.kind[once]].reshape(-1)
    of = np.repeat(original[text[once]], width)
    # Of marks that explain the same, a whole word comes first, then the longest beginning.
    exact = np.tile(np.array([max(BEGINNINGS) + 1, *BEGINNINGS]) / 100, len(once))
    used = feature != 0
    feature, of, exact = feature[used], of[used], exact[used]
    _, one = np.unique(mix(feature) ^ of.astype(np.uint64), return_index=True)
    names, example, at = np.unique(feature[one], return_index=True, return_inverse=True)
    bad = toxic[of[one]]
    hits, misses = np.bincount(at, bad, len(names)), np.bincount(at, ~bad, len(names))
    good = (hits >= MIN_PLACES) & (hits >= MIN_PRECISION * (hits + misses))
    candidates, wrong = names[good], (misses - exact[one][example])[good]
    where = _look_up(feature, candidates)
    inside = (where < len(candidates)) & toxic[of]
    pairs = np.unique(where[inside] * len(toxic) + of[inside])
    candidate, document = pairs // len(toxic), pairs % len(toxic)
    chosen, left = [], np.ones(len(pairs), dtype=bool)
    while left.any():
        gain = np.bincount(candidate[left], minlength=len(candidates))
        best = int((gain - CLEAN_WEIGHT * wrong).argmax())
        if gain[best] < MIN_NEW:
            break
        chosen.append(candidates[best])
        explained = np.zeros(len(toxic), dtype=bool)
        explained[document[candidate == best]] = True
        left &= ~explained[document]
    return np.sort(np.array(chosen, dtype=np.uint64))


def _marginals(emit: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log odds of toxic at each step of many chains (steps x chains), with both messages.

    With two tags a message is one number, the log ratio of toxic to clean.
    """
    enter, leave, stay = change
    forward, backward = np.empty_like(emit), np.zeros_like(emit)
    forward[0] = emit[0]
    for t in range(1, len(emit)):
        ratio = forward[t - 1]
        forward[t] = emit[t] + np.logaddexp(enter, ratio + stay) - np.logaddexp(0, ratio + leave)
    for t in range(len(emit) - 2, -1, -1):
        ratio = backward[t + 1] + emit[t + 1]
        backward[t] = np.logaddexp(leave, ratio + stay) - np.logaddexp(0, ratio + enter)
    return forward + backward, forward, backward


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def fit(tokens: Tokens, toxic: np.ndarray, original: np.ndarray) -> TagModel:
    """Train on windows around labelled tokens and as many windows elsewhere.

    Without a feature that marks toxic documents nothing is ever tagged.
    """
    marks = toxic_features(tokens, toxic, original)
    text = owners(tokens.first)
    tagged = (_look_up(tokens.features, marks) < len(marks)).any(axis=1)[tokens.kind] if len(marks) else np.zeros(len(text), dtype=bool)
    if not tagged.any():
        return NO_MODEL
    tagged, marked = tagged & toxic[text], tagged
    random = np.random.default_rng(0)
    at = np.flatnonzero(marked)
    at = at[random.permutation(len(at))[:6000]]
    starts = np.concatenate([at - random.integers(0, WINDOW, len(at)), random.integers(0, len(text), 2 * len(at))])
    starts = starts[(starts >= 0) & (starts + WINDOW <= len(text))]
    starts = starts[text[starts] == text[starts + WINDOW - 1]]
    if not len(starts):
        starts = np.zeros(1, dtype=np.int64)
    steps = np.minimum(starts[None, :] + np.arange(WINDOW)[:, None], len(text) - 1)
    tag = tagged[steps].astype(np.float64)

    seen = tokens.features[tokens.kind[steps]]
    names, count = np.unique(seen[seen != 0], return_counts=True)
    known = names[count >= 3]
    feature = _look_up(seen, known)
    before = np.full(steps.shape, len(known))
    before[1:] = feature[:-1, :, 0]
    n = len(known) + 1
    weight, after, change, bias = np.zeros(n), np.zeros(n), np.zeros(3), np.zeros(1)
    parameters = [weight, after, change, bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    for step in range(1, STEPS + 1):
        emit = bias + weight[feature].sum(axis=2) + after[before]
        odds, forward, backward = _marginals(emit, change)
        error = _sigmoid(odds) - tag
        pair = np.stack([  # log weights of the tag pairs beside clean-clean
            change[0] + emit[1:] + backward[1:],
            change[1] + forward[:-1],
            change[2] + forward[:-1] + emit[1:] + backward[1:],
        ])
        top = np.maximum(pair.max(axis=0), 0)
        share = np.exp(pair - top) / (np.exp(pair - top).sum(axis=0) + np.exp(-top))
        held = np.stack([(1 - tag[:-1]) * tag[1:], tag[:-1] * (1 - tag[1:]), tag[:-1] * tag[1:]])
        gradients = [
            np.bincount(feature.reshape(-1), np.repeat(error.reshape(-1), feature.shape[2]), n),
            np.bincount(before.reshape(-1), error.reshape(-1), n),
            (share - held).sum(axis=(1, 2)),
            np.array([error.sum()]),
        ]
        for p, g, (m, v) in zip(parameters, gradients, moments):
            g = g / steps.shape[1] + PENALTY * p
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        weight[-1] = after[-1] = 0  # features without a weight of their own
    model = TagModel(float(bias[0]), known, weight, after, change)
    return replace(model, document=_document_line(_expected(toxic_chance(tokens, model), tokens.first), toxic))


def _expected(p: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many toxic tokens each text has among those likelier toxic than not, as log(1 + n)."""
    return np.log1p(per_text(np.where(p >= TOKEN_THRESHOLD, p, 0.0), first))


def _document_line(x: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic regression of document labels on one number, by Newton's method."""
    rows, w = np.column_stack([np.ones(len(x)), x]), np.zeros(2)
    for _ in range(30):
        p = _sigmoid(rows @ w)
        bend = (rows * (p * (1 - p))[:, None]).T @ rows + np.diag([0.01, 0.01])
        w += np.clip(np.linalg.solve(bend, rows.T @ (toxic - p) - 0.01 * w), -4, 4)
    return float(w[0]), float(w[1])


def train(documents: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = PER_CLASS) -> TagModel:
    """Fit on about ``per_class`` documents of each label outside the held-out fifth."""
    rows = labelled_texts(documents, labels, label, per_class).toPandas().sort_values(["doc_id", "label", "text"])
    if rows.empty:
        return NO_MODEL
    toxic = rows["label"].to_numpy() == 1
    return fit(Tokens.of(Texts(pa.array(rows["text"], type=pa.string()))), toxic, originals(rows["text"].tolist(), toxic))


def toxic_chance(tokens: Tokens, model: TagModel) -> np.ndarray:
    """The probability that each token is toxic."""
    place = _look_up(tokens.features, model.known)
    own, left = model.weight[place].sum(axis=1)[tokens.kind], model.after[place[:, 0]][tokens.kind]
    emit = model.bias + own
    emit[1:] += left[:-1]
    begins = tokens.first[:-1][np.diff(tokens.first) > 0]
    emit[begins] = model.bias + own[begins]
    # Chains run side by side, longest first, so that step t touches only the texts that reach it.
    length = np.diff(tokens.first)
    order = np.argsort(-length, kind="stable")
    begin, length = tokens.first[:-1][order], length[order]
    alive = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), side="left")
    enter, leave, stay = np.exp(np.clip(model.change, -30, 30))
    weight = np.exp(np.clip(emit, -30, 30))
    forward, backward = weight.copy(), np.ones_like(weight)
    for t in range(1, len(alive)):
        at = begin[: alive[t]] + t
        ratio = forward[at - 1]
        forward[at] *= (enter + ratio * stay) / (1 + ratio * leave)
    for t in range(len(alive) - 1, 0, -1):
        at = begin[: alive[t]] + t
        ratio = backward[at] * weight[at]
        backward[at - 1] = (leave + ratio * stay) / (1 + ratio * enter)
    odds = forward * backward
    return odds / (1 + odds)


def _characters(texts: Texts, at: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Byte positions as character positions within their text."""
    before = np.zeros(len(texts.data) + 1, dtype=np.int64)
    np.cumsum((texts.data & 0xC0) != 0x80, out=before[1:])
    return before[at] - before[texts.offsets[text]]


def find_toxic(
    documents: DataFrame, model: TagModel, threshold: float = 0.5, keep: list[str] | None = None, text: str = "text"
) -> DataFrame:
    """``documents`` with ``score``, ``predicted`` and ``spans``.

    A NULL text or one without letters scores as one without toxic tokens.
    ``spans`` lists the start and end, in characters, of each
    run of toxic tokens. Equal texts get equal results, and columns named like
    the results are replaced.
    """

    def compute(texts: Texts) -> dict[str, np.ndarray | pa.Array]:
        tokens = Tokens.of(texts)
        p = toxic_chance(tokens, model)
        of = owners(tokens.first)
        score = _sigmoid(model.document[0] + model.document[1] * _expected(p, tokens.first))
        hot = np.flatnonzero(p >= TOKEN_THRESHOLD)
        joined = np.zeros(len(hot), dtype=bool)
        joined[1:] = (np.diff(hot) == 1) & (of[hot[1:]] == of[hot[:-1]])
        opens = np.flatnonzero(~joined)
        closes = np.append(opens[1:], len(hot))[: len(opens)] - 1
        text_of = of[hot[opens]]
        ends = pa.StructArray.from_arrays(
            [
                pa.array(_characters(texts, tokens.start[hot[opens]], text_of)),
                pa.array(_characters(texts, tokens.end[hot[closes]], text_of)),
            ],
            names=["start", "end"],
        )
        spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(text_of, np.arange(len(texts) + 1)), pa.int32()), ends)
        return {"score": score, "predicted": (score >= threshold).astype(np.int32), "spans": spans}

    fields = "score double, predicted int, spans array<struct<start: long, end: long>>"
    return annotate(documents, compute, fields, keep, text, TAG_SLICE_BYTES)
