"""Rendering rows as statement files and reading them back gives the same rows.

The rows are random and made up for the test: text with quotes, commas,
line breaks, pipes and non-ASCII letters; negative and large money; NULLs.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from brokerledger.functions.clean import description_value
from brokerledger.operators.validate import check_records, normalize
from brokerledger.plans.store import new_run_dir
from brokerledger.schema import LEDGER_COLUMNS, LEDGER_SCHEMA
from brokerledger.sources.render import read_rendered_statements, write_statement_files
from brokerledger.sources.statements import parse_records, unreadable_files

ALPHABET = list("abcXYZ019 ,.$()") + ['"', '""', "\n", "|", "é", "ß", "字", "—"]
CODES = ["Buy", "Sell", "STO", "BTC", "OEXP", "ACH", "CDIV", "sell", "X9"]


def _text(rng: random.Random, n: int) -> str:
    return "".join(rng.choice(ALPHABET) for _ in range(rng.randint(1, n)))


def _money(rng: random.Random, scale: int):
    if rng.random() < 0.15:
        return None
    digits = rng.choice([1, 3, 7, 13])
    value = Decimal(rng.randint(0, 10**digits)) / Decimal(10**scale)
    return -value if rng.random() < 0.4 else value


def _rows(n: int = 400):
    rng = random.Random(7)
    rows = []
    for i in range(n):
        day = dt.date(2018, 1, 2) + dt.timedelta(days=rng.randint(0, 3000))
        rows.append(
            (
                rng.randint(1, 5),
                day,
                day + dt.timedelta(days=rng.randint(0, 2)),
                day + dt.timedelta(days=rng.randint(0, 3)),
                rng.choice(["", "ACME", "BÉTA", "X,Y", 'Q"Z']),
                _text(rng, 40) + f" #{i}",
                rng.choice(CODES),
                None if rng.random() < 0.2 else Decimal(rng.randint(0, 10**9)) / Decimal(10**6),
                _money(rng, 4),
                _money(rng, 2),
                "Report",
            )
        )
    return rows


def test_rendered_statements_read_back_exactly(spark):
    raw = spark.createDataFrame(_rows(), LEDGER_SCHEMA)
    # Descriptions as a load stores them: the first line break is a pipe.
    ledger = raw.withColumn("description", description_value("description"))
    folder = new_run_dir(spark, "test")
    write_statement_files(ledger, f"{folder}/statements", max_records_per_file=50)
    files, texts = read_rendered_statements(spark, f"{folder}/statements")
    assert unreadable_files(texts).count() == 0
    records = parse_records(texts)
    assert records.where(F.col("n_fields") != 9).count() == 0
    typed = normalize(check_records(records, files))
    got = sorted((tuple(r) for r in typed.select(*LEDGER_COLUMNS).collect()), key=repr)
    want = sorted((tuple(r) for r in ledger.collect()), key=repr)
    assert len(got) == len(want)
    assert got == want


def test_rendered_files_are_listed_once(spark, tmp_path):
    """Listing many account folders takes a Spark job of its own."""
    day = dt.date(2024, 1, 2)
    rows = [(i, day, day, day, "ACME", "Acme", "Buy", None, None, None, "Report") for i in range(40)]
    write_statement_files(spark.createDataFrame(rows, LEDGER_SCHEMA), str(tmp_path / "out"))
    spark.sparkContext.setJobGroup("listing", "listing")
    files, texts = read_rendered_statements(spark, str(tmp_path / "out"))
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("listing")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) == 1
    assert files.join(texts, "file_id").where("content LIKE '%Acme%'").count() == 40
