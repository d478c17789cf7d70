"""Tag probabilities against all tag sequences; spans and held-out accuracy on invented insults."""

from __future__ import annotations

import math
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from made_texts import odd_documents, same_for_equal_texts, text, words
from pyspark.sql import functions as F

from brokerledger.llm import toxic_spans
from brokerledger.llm.byte_text import Texts
from brokerledger.llm.labelled import held_out

# Invented words that stand for insults in these tests.
INSULTS = ["zorgle", "blathik", "quimpf"]


def test_probabilities_equal_those_over_all_tag_sequences():
    r = np.random.default_rng(1)
    texts = ["aa bb cc aa dd", "bb", "", "dd dd cc unknown bb aa"]
    tokens = toxic_spans.Tokens.of(Texts(pa.array(texts)))
    known = np.sort(np.unique(toxic_spans.Tokens.of(Texts(pa.array(["aa bb cc dd"]))).word))
    weight, after, change = r.normal(size=5), r.normal(size=5), r.normal(size=3)
    weight[-1] = after[-1] = 0
    model = toxic_spans.TagModel(0.3, known, weight, after, change)
    got = toxic_spans.toxic_chance(tokens, model)
    place = [int(np.searchsorted(known, w)) if w in known else 4 for w in tokens.word]
    for first, last in zip(tokens.first[:-1], tokens.first[1:]):
        own = place[first:last]
        emit = [0.3 + weight[p] + (after[own[i - 1]] if i else 0) for i, p in enumerate(own)]
        total, toxic = 0.0, np.zeros(len(own))
        for tags in product((0, 1), repeat=len(own)) if own else ():
            pairs = zip(tags, tags[1:])
            moves = {(0, 0): 0.0, (0, 1): change[0], (1, 0): change[1], (1, 1): change[2]}
            w = math.exp(sum(e for e, t in zip(emit, tags) if t) + sum(moves[p] for p in pairs))
            total += w
            toxic += w * np.array(tags)
        assert got[first:last] == pytest.approx(toxic / total if own else [])


@pytest.fixture(scope="module")
def judged(spark):
    """A third of the documents hold insults; a few of those labels are missing."""
    r, known = random.Random(3), words(9, 300)
    docs, labels = [], []
    for i in range(1800):
        t = text(r, known, r.randint(15, 60)).split()
        if i % 3 == 0:
            for _ in range(r.randint(2, 4)):
                t.insert(r.randrange(len(t)), r.choice(INSULTS).capitalize() + r.choice(["", "s", "ish"]))
        docs.append((i, " ".join(t)))
        labels.append((i, int(i % 3 == 0) if r.random() > 0.02 else None))
    return spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_held_out_documents_and_spans(judged):
    docs, labels = judged
    model = toxic_spans.train(docs, labels)
    rows = toxic_spans.find_toxic(docs.where(held_out()), model).collect()
    assert len(rows) > 300
    assert np.mean([r.predicted == int(r.doc_id % 3 == 0) for r in rows]) > 0.98
    found = {r.text[s.start : s.end].lower() for r in rows for s in r.spans}
    offending = [f for f in found if all(w.startswith(tuple(i[:4] for i in INSULTS)) for w in f.split())]
    assert len(offending) > 0.9 * len(found) > 0


def test_an_insult_in_a_fixed_phrase_is_learnt_and_a_copied_word_is_not(spark):
    r, known = random.Random(4), words(9, 300)
    copied = text(r, known, 40)
    docs = []
    for i in range(900):
        t = f"{text(r, known, 20)} you {INSULTS[0]} {text(r, known, 20)}" if i % 3 == 0 else text(r, known, 40)
        docs.append((i, t, int(i % 3 == 0)))
    docs += [(1000 + i, f"{copied} plimsor {known[i]}", 1) for i in range(3)] + [(2000 + i, f"{copied} plimsor", 1) for i in range(30)]
    df = spark.createDataFrame(docs, "doc_id long, text string, toxic int")
    model = toxic_spans.train(df, df)
    rows = toxic_spans.find_toxic(df.where(held_out() & (F.col("doc_id") < 1000)), model).collect()
    assert np.mean([r.predicted == r.toxic for r in rows]) > 0.98
    assert toxic_spans.find_toxic(spark.createDataFrame([("a plimsor",)], "text string"), model).first().spans == []


def test_spans_count_characters(spark, judged):
    model = toxic_spans.train(*judged)
    row = toxic_spans.find_toxic(spark.createDataFrame([("Ünï 日本 😀 Zorgle, é",)], "text string"), model).first()
    assert [row.text[s.start : s.end] for s in row.spans] == ["Zorgle"]


def test_odd_and_empty_tables(spark, judged):
    docs, labels = judged
    df = odd_documents(spark, "spans")
    for model in (toxic_spans.train(docs, labels), toxic_spans.train(docs.limit(0), labels), toxic_spans.train(docs, labels.limit(0))):
        rows = toxic_spans.find_toxic(df, model).collect()
        assert len(rows) == df.count() and same_for_equal_texts(rows, "score", "predicted", "spans")
        assert all(0 <= r.score < 0.5 and r.spans == [] for r in rows)
    assert toxic_spans.find_toxic(df.limit(0), model).collect() == []


def test_an_insult_that_mostly_stands_beside_another_is_learnt():
    r, known = random.Random(8), words(5, 300)
    held = [INSULTS[:2]] * 30 + [INSULTS[:1]] * 10 + [INSULTS[1:2]] * 4 + [[]] * 100
    texts = [" ".join([*text(r, known, 20).split(), *insults]) for insults in held]
    tokens, toxic = toxic_spans.Tokens.of(Texts(pa.array(texts))), np.array([bool(h) for h in held])
    marks = toxic_spans.toxic_features(tokens, toxic, np.arange(len(texts)))
    assert all(np.isin(toxic_spans.Tokens.of(Texts(pa.array([i]))).features, marks).any() for i in INSULTS[:2])
