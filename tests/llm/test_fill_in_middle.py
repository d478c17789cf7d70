"""Transformed texts against a plain rendering, and their exact restoration."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from made_texts import odd_documents, text, words

from brokerledger.llm import fill_in_middle as fim


def plain_transform(doc_id: int | None, text: str | None, percent: int, spm_percent: int) -> tuple:
    """n, form, prefix and middle lengths and the transformed text, line by line."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if doc_id is None or not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return len(lines), "plain", None, None, text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    p, m, s = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < spm_percent:
        return len(lines), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(lines), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.fixture(scope="module")
def documents(spark):
    r, known = random.Random(5), words(5, 80) + ["É", "😀", "<", "<P", "P>", ">"]
    rows = [(i, "\n".join(text(r, known, r.randint(0, 9)) for _ in range(r.randint(1, 12)))) for i in range(100, 300)]
    rows += [(300, "a <P> b\nc"), (301, "line\n" * 90_000), (302, "x" * 200_000 + "\ny"), (-5, "one\ntwo\n"), (303, "\n\n")]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    return made.unionByName(odd_documents(spark, "form").select("doc_id", "text"))


@pytest.mark.parametrize("percent, spm_percent", [(100, 50), (40, 0), (0, 50)])
def test_outputs_and_restored_texts(spark, documents, percent, spm_percent):
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    expected = []
    for r in documents.collect():
        *known, output = plain_transform(r.doc_id, r.text, percent, spm_percent)
        expected.append((r.doc_id, *known, sha(output), sha(r.text or "")))
    found = fim.digests(fim.transform(documents, percent=percent, spm_percent=spm_percent)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_whole_transformed_texts(spark, documents):
    found = fim.texts(fim.transform(documents)).collect()
    expected = []
    for r in documents.collect():
        _, form, _, _, output = plain_transform(r.doc_id, r.text, 100, 50)
        expected.append((r.doc_id, form, output))
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_pieces_are_whole_lines_of_bounded_size(spark, documents):
    sizes = [len(r.piece) for r in fim.transform(documents.where("doc_id = 301")).collect()]
    assert len(sizes) > 5 and max(sizes) < fim.PIECE_BYTES + 10


def test_clashing_columns_and_empty_tables(spark):
    df = odd_documents(spark, "row")
    assert fim.digests(fim.transform(df)).count() == df.count()
    assert fim.digests(fim.transform(df.limit(0))).collect() == []
    assert fim.texts(fim.transform(df.limit(0))).collect() == []
