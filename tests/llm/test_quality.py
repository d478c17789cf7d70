"""Text measures and rules against plain Python; the classifier by held-out accuracy."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from made_texts import ODD_TEXTS, odd_documents, same_for_equal_texts, text, words
from pyspark.sql import functions as F

from brokerledger.llm import quality_model, quality_rules
from brokerledger.llm.labelled import held_out, sample_by_class, texts_labelled_good

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text: str | None) -> tuple[int, ...]:
    t = text or ""
    found = WORD.findall(t)
    lines = [line for line in t.split("\n") if WORD.search(line)]
    windows = [tuple(found[i : i + 5]) for i in range(len(found) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    return (
        len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(covered)
    )


def random_texts(n: int) -> list[str]:
    r = random.Random(3)
    return ["".join(r.choice(["a ", "b ", "c\n", "é ", "# ", "\t", "a b c a b\n"]) for _ in range(r.randint(0, 60))) for _ in range(n)]


def test_counts_and_base_rules_equal_plain_python(spark):
    texts = random_texts(300) + ODD_TEXTS
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    ratios = np.zeros(1 << quality_rules.BUCKET_BITS)
    rows = quality_rules.apply_rules(df, ratios).orderBy("doc_id").collect()
    for r in rows:
        expected = plain_counts(r.text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, r.text[:60]
        assert r.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
        assert r.kept == (not r.base_failed)


def test_ratio_rejects_texts_unlike_the_trusted_ones(spark):
    r = random.Random(1)
    good, bad = words(1, 300), words(2, 300)
    trusted = spark.createDataFrame([(text(r, good, 40),) for _ in range(300)], "text string")
    fresh = [(i, text(r, good if i % 2 else bad, 40)) for i in range(100)]
    corpus = spark.createDataFrame(fresh, "doc_id long, text string")
    counts = quality_rules.ngram_counts(corpus.select("text").union(trusted))
    ratios = quality_rules.log_ratios(quality_rules.ngram_counts(trusted), counts)
    for row in quality_rules.apply_rules(corpus, ratios).collect():
        assert row.kept == bool(row.doc_id % 2)


def test_ngram_counts_cover_every_word_and_pair(spark):
    df = spark.createDataFrame([("a b c",), ("a",), (None,), ("",)], "text string")
    assert quality_rules.ngram_counts(df).sum() == 3 + 2 + 1


def test_rules_on_odd_and_empty_tables(spark):
    df = odd_documents(spark, "kept")
    ratios = quality_rules.log_ratios(quality_rules.ngram_counts(df), quality_rules.ngram_counts(df))
    rows = quality_rules.apply_rules(df, ratios).collect()
    assert len(rows) == df.count()
    assert same_for_equal_texts(rows, "kept", "score", "n_words")
    assert all(r.kept in (True, False) for r in rows)
    none = df.limit(0)
    ratios = quality_rules.log_ratios(quality_rules.ngram_counts(none), quality_rules.ngram_counts(none))
    assert quality_rules.apply_rules(none, ratios).collect() == []


@pytest.fixture(scope="module")
def graded(spark):
    """Documents whose label follows repeated words; every tenth label is wrong."""
    r, known = random.Random(7), words(4, 400)
    docs, labels = [], []
    for i in range(1500):
        bad = i % 3 == 0
        docs.append((i, text(r, known[:6] if bad else known, r.randint(20, 60))))
        labels.append((i, int(bad) if r.random() < 0.1 else int(not bad)))
    return spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int")


def test_classifier_on_held_out_documents(graded):
    docs, labels = graded
    model = quality_model.train(docs, labels)
    rows = quality_model.classify(docs.where(held_out()), model, threshold=0.5).collect()
    right = [r.predicted == int(r.doc_id % 3 != 0) for r in rows]
    assert len(right) > 200 and np.mean(right) > 0.95


def test_score_is_the_sum_of_the_table_entries():
    r = np.random.default_rng(0)
    x = r.integers(0, 8, (300, 3)).astype(float)
    model = quality_model.fit(x, ((x[:, 0] > 3) ^ (x[:, 1] > 3)).astype(float))
    for row, score in zip(x[:40], model.score(x[:40])):
        total = model.intercept + sum(t[sum(e <= v for e in edges)] for t, edges, v in zip(model.tables, model.edges, row))
        for (i, j), t in model.pairs.items():
            total += t[sum(e <= row[i] for e in model.pair_edges[i]), sum(e <= row[j] for e in model.pair_edges[j])]
        assert score == pytest.approx(1 / (1 + np.exp(-total)))
    # Neither feature tells alone, so only their joint table can.
    assert np.mean((model.score(x) > 0.5) == ((x[:, 0] > 3) ^ (x[:, 1] > 3))) > 0.95


def test_classifier_on_odd_and_empty_tables(spark, graded):
    docs, labels = graded
    df = odd_documents(spark, "score")
    rows = quality_model.classify(df, quality_model.train(docs, labels)).collect()
    assert len(rows) == df.count() and all(0 <= r.score <= 1 for r in rows)
    assert same_for_equal_texts(rows, "score", "predicted")
    untaught = quality_model.train(docs.limit(0), labels)
    assert {r.score for r in quality_model.classify(df, untaught).collect()} == {0.5}
    assert quality_model.classify(df.limit(0), untaught).collect() == []


def test_samples_leave_out_held_out_rows_and_unknown_labels(spark):
    df = spark.range(2000).selectExpr("id AS doc_id", "IF(id % 10 = 0, NULL, id % 2) AS label")
    everything = sample_by_class(df, "label", 10_000)
    assert everything.where(held_out()).count() == 0
    assert everything.count() == df.where(~held_out()).where("label IS NOT NULL").count()
    assert sample_by_class(df, "label", 100).count() < 300


def test_every_document_labelled_good_is_trusted_once(spark):
    documents = spark.range(2000).selectExpr("id AS doc_id", "CAST(id AS string) AS text", "1 AS quality")
    labels = spark.range(3000).selectExpr("id AS doc_id", "CAST(CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN 0 END AS int) AS quality")
    found = texts_labelled_good(documents, labels.union(labels.limit(50)))
    expected = documents.where((F.col("doc_id") % 3 == 0) & ~held_out())
    assert sorted(r.doc_id for r in found.collect()) == sorted(r.doc_id for r in expected.collect())
    assert texts_labelled_good(documents, labels.limit(0)).count() == 0
