"""Invented words, texts and tables for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

#: Texts that operators tend to stumble over, all invented.
ODD_TEXTS = [
    None, "", " ", "\n\n\n", "a", "  lead and trail  ", "tab\tand\x0bvertical\x0cfeed\r\n", "no-break space",
    "É È Ü ß ñ 日本語 😀😀", "#*$%&|<>", "x\nx\nx\n x\nx ", "one two three four five one two three four five",
    "ab" * 40_000, "word " * 30_000, "12345 67890", "\x00 zero byte",
]


def words(seed: int, count: int, letters: str = "abcdefghijklmnoprstuvwz") -> list[str]:
    """Distinct invented words."""
    r, found = random.Random(seed), set()
    while len(found) < count:
        found.add("".join(r.choice(letters) for _ in range(r.randint(2, 9))))
    return sorted(found)


def text(r: random.Random, vocabulary: list[str], n: int) -> str:
    return " ".join(r.choice(vocabulary) for _ in range(n))


def odd_documents(spark: SparkSession, clash: str) -> DataFrame:
    """Documents with odd texts, repeated rows, a NULL id and a column named like a result."""
    rows = [(i, t, "en", f"own {i}") for i, t in enumerate(ODD_TEXTS)]
    rows += rows[:12] + [(None, "text without an id", None, None), (99, None, None, None)]
    return spark.createDataFrame(rows, f"doc_id long, text string, lang string, `{clash}` string")


def same_for_equal_texts(rows: list, *columns: str) -> bool:
    """Whether rows with equal texts agree in ``columns``."""
    seen: dict = {}
    return all(seen.setdefault(r["text"], tuple(r[c] for c in columns)) == tuple(r[c] for c in columns) for r in rows)
