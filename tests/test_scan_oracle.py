"""The statement scan agrees with Python's csv module on the stored statement texts."""

from __future__ import annotations

import csv
import io

import pytest

from brokerledger.schema import STATEMENT_FIELDS
from brokerledger.sources.statements import parse_records, unreadable_files
from brokerledger.sources.tables import Tables


def _python_records(file_id: int, content: str):
    rows = [r for r in csv.reader(io.StringIO(content, newline=""), strict=True) if r]
    out = []
    for no, fields in enumerate(rows[1:], start=1):
        nine = fields[:9] + [None] * (9 - len(fields[:9]))
        extra = fields[9:] or None
        out.append((file_id, no, *nine, extra, len(fields)))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01", "sf0.1"])
def test_scan_matches_python_csv(spark, data_dir, scale):
    texts = Tables(spark, f"{data_dir}/{scale}").texts
    bad = {r.file_id for r in unreadable_files(texts).collect()}
    want = []
    for r in texts.collect():
        if r.file_id in bad:
            with pytest.raises(csv.Error):
                _python_records(r.file_id, r.content)
            continue
        want.extend(_python_records(r.file_id, r.content))
    cols = ["file_id", "record_no", *STATEMENT_FIELDS, "extra_fields", "n_fields"]
    got = [tuple(r[c] for c in cols) for r in parse_records(texts).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
