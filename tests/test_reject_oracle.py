"""Which records are rejected, decided again in plain Python on the stored tables."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pytest

from brokerledger.operators.validate import check_records
from brokerledger.plans.load import StatementBatch
from brokerledger.sources.tables import Tables

DATE = re.compile(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}")
LEADING = re.compile(r"[0-9]+(\.[0-9]+)?")
PLAIN = re.compile(r"[0-9]+(\.[0-9]+)?")


def _bad_date(s):
    if s is None or not DATE.fullmatch(s):
        return True
    m, d, y = (int(x) for x in s.split("/"))
    try:
        dt.date(y, m, d)
    except ValueError:
        return True
    return False


def _bad_quantity(s):
    if s is None or s == "":
        return False
    m = LEADING.match(s)
    return m is None or len(m.group(0).split(".")[0].lstrip("0")) > 12


def _bad_money(s, int_digits):
    if s is None or s == "":
        return False
    body = s.replace("$", "").replace(",", "")
    if body.startswith("(") and body.endswith(")"):
        body = body[1:-1]
    if not PLAIN.fullmatch(body):
        return True
    return len(body.split(".")[0].lstrip("0")) > int_digits


def _rejected(r, files):
    return (
        r.n_fields < 9
        or r.file_id not in files
        or any(_bad_date(r[c]) for c in ("activity_date", "process_date", "settle_date"))
        or _bad_quantity(r.quantity)
        or _bad_money(r.price, 14)
        or _bad_money(r.amount, 16)
    )


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_rejects_match_python(spark, data_dir, scale):
    t = Tables(spark, f"{data_dir}/{scale}")
    records = StatementBatch(files=t.files, rows=t.rows, texts=t.texts).records()
    files = {r.file_id for r in t.files.select("file_id").collect()}
    want = Counter((r.file_id, r.record_no) for r in records.collect() if _rejected(r, files))
    got = Counter(
        (r.file_id, r.record_no)
        for r in check_records(records, t.files).where("reject_reason IS NOT NULL").collect()
    )
    assert got == want
