"""The pipeline on invented documents with insults, copies and texts without letters."""

from __future__ import annotations

import random

import pytest
from made_texts import ODD_TEXTS, text, words
from pyspark.sql import functions as F

import corpus_pipeline
from brokerledger.llm.labelled import held_out

DOCUMENTS = "doc_id long, text string, lang string, source string, score string"

# An invented word that stands for an insult.
INSULT = "zorgle"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    r, vocabulary = random.Random(1), {"aa": words(1, 400, "abcdefgh"), "bb": words(2, 400, "ghijklmn")}
    rows, labels = [], []
    for i in range(900):
        lang = ["aa", "bb"][i % 2]
        t = text(r, vocabulary[lang], 80)
        if i % 5 == 0:
            t += f" {r.choice(vocabulary[lang])} {INSULT} {r.choice(vocabulary[lang])} {INSULT}"
        rows.append((i, t, lang, "site", "own"))
        labels.append((i, int(i % 5 == 0)))
    rows += [(1000 + i, rows[i][1], "aa", "mirror", "own") for i in range(1, 50)]  # exact copies
    rows += [(2000 + i, t, None, None, None) for i, t in enumerate(ODD_TEXTS)]
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_stages_drop_what_they_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, ids = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns
        ids[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    clean = {i for i in range(900) if i % 5}
    assert ids["toxicity"] & set(range(900)) == clean
    assert ids["language"] & set(range(900)) == clean
    assert 2001 not in ids["language"] and 2004 in ids["language"]
    assert ids["near duplicates"] & set(range(900)) == clean
    assert not ids["near duplicates"] & {1000 + i for i in range(1, 50) if i % 5}


def test_language_stage_drops_what_reads_like_no_language(spark, folder):
    # Invented: a script never learnt, random letters, and one letter among signs.
    odd = [(1, "это невыученный язык другими буквами"), (2, "zqxv wqzzx vxqkw qqzvx"), (3, "#*$%&|<> 12345 a 67890 #*$%&|<>" * 9)]
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id < 900")
    rows = spark.createDataFrame([(-i, t, None, None, None) for i, t in odd], DOCUMENTS)
    kept = corpus_pipeline.keep_known_languages(spark, docs.unionByName(rows), folder)
    assert {r.doc_id for r in kept.collect()} == set(range(900))


def test_language_stage_keeps_texts_with_letters_where_no_language_is_known(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("lang", F.when(held_out(), F.col("lang")))
    kept = corpus_pipeline.keep_known_languages(spark, docs, folder)
    assert kept.count() == docs.where(F.col("text").rlike(r"\p{L}")).count() > 900


def test_result_packs_every_document_left(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in rows} >= {i for i in range(900) if i % 5}
    assert all(r.sequence_id for r in rows if r.length)


def test_empty_documents(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
