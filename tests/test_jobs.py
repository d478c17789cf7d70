"""Load-based jobs checked against plain Python over the same typed records."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from brokerledger.operators import analytics as A
from brokerledger.operators import reports as R
from brokerledger.operators.validate import check_records
from brokerledger.plans import jobs
from brokerledger.plans.load import BATCH_ORDER, StatementBatch
from brokerledger.schema import KEY, LEDGER_COLUMNS
from brokerledger.sources.tables import Tables

from helpers import spark_rows

SCALE = "odd"


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/{SCALE}"


@pytest.fixture(scope="module")
def typed(spark, tables):
    """Valid typed records of every statement, in batch order."""
    t = Tables(spark, tables)
    batch = StatementBatch(files=t.files, rows=t.rows, texts=t.texts)
    checked = check_records(batch.records(), t.files).where(F.col("reject_reason").isNull())
    rows = checked.select(*BATCH_ORDER, *LEDGER_COLUMNS).collect()
    return sorted(rows, key=lambda r: tuple((x is None, x) for x in (r.received_at, r.file_id, r.record_no)))


def _key(r):
    return tuple(r[c] for c in KEY)


def _first_new(records, stored_keys):
    seen = set(stored_keys)
    added, skipped = [], []
    for r in records:
        k = _key(r)
        if k in seen:
            skipped.append(r)
        else:
            seen.add(k)
            added.append(r)
    return added, skipped


def _ledger_tuples(rows):
    return sorted((tuple(r[c] for c in LEDGER_COLUMNS) for r in rows), key=repr)


def test_skipped_duplicates(spark, tables, typed):
    stored = {_key(r) for r in Tables(spark, tables).ledger.collect()}
    _, skipped = _first_new(typed, stored)
    got = Counter((r.file_id, r.record_no, r.in_ledger) for r in jobs.skipped_duplicates(spark, tables).collect())
    want = Counter((r.file_id, r.record_no, _key(r) in stored) for r in skipped)
    assert got == want


def test_load_summary_by_file(spark, tables, typed):
    summary = jobs.load_summary_by_file(spark, tables).collect()
    t = Tables(spark, tables)
    assert len(summary) == t.files.count()
    stored = {_key(r) for r in t.ledger.collect()}
    added, _ = _first_new(typed, stored)
    by_file = Counter(r.file_id for r in added)
    assert {r.file_id: r.n_added for r in summary if r.n_added} == dict(by_file)
    assert all(r.n_records == r.n_added + r.n_skipped + r.n_rejected for r in summary)


def test_load_arrivals_since(spark, tables, typed):
    since = dt.datetime(2025, 1, 1)
    stored = {_key(r) for r in Tables(spark, tables).ledger.collect()}
    recent = [r for r in typed if r.received_at is not None and r.received_at >= since]
    added, _ = _first_new(recent, stored)
    got = jobs.load_arrivals_since(spark, tables, dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)).collect()
    assert _ledger_tuples(got) == _ledger_tuples(added)


def test_rebuild_ledger(spark, tables, typed):
    added, _ = _first_new(typed, set())
    seen = {_key(r) for r in added}
    manual = sorted(Tables(spark, tables).manual.collect(), key=lambda r: (r.entered_at, r.entry_id))
    accepted = []
    for r in manual:
        if _key(r) not in seen:
            seen.add(_key(r))
            accepted.append({**{c: r[c] for c in LEDGER_COLUMNS if c != "source"}, "source": "Manual"})
    got = jobs.rebuild_ledger(spark, tables).collect()
    assert _ledger_tuples(got) == _ledger_tuples(added + accepted)


def test_ledger_repair_keeps_one_row_per_key(spark, tables):
    ledger = Tables(spark, tables).ledger.collect()
    rest = [c for c in LEDGER_COLUMNS if c not in KEY]
    best = {}
    for r in ledger:
        k = _key(r)
        order = tuple((r[c] is not None, r[c]) for c in rest)
        if k not in best or order < best[k][0]:
            best[k] = (order, r)
    got = jobs.ledger_repair(spark, tables).collect()
    assert _ledger_tuples(got) == _ledger_tuples([r for _, r in best.values()])


def test_statement_to_positions_and_report(spark, tables):
    loaded = jobs.load_statements(spark, tables)
    assert spark_rows(jobs.statement_to_positions(spark, tables)) == spark_rows(A.running_positions(loaded))
    assert spark_rows(jobs.statement_to_report(spark, tables)) == spark_rows(R.instrument_report(loaded))


def test_restated_positions(spark, tables):
    before = {(r.account_id, r.instrument, r.activity_date): (r.cumulative_total_quantity, r.cumulative_total_investment)
              for r in A.running_positions(Tables(spark, tables).ledger).collect()}
    after = {(r.account_id, r.instrument, r.activity_date): (r.cumulative_total_quantity, r.cumulative_total_investment)
             for r in A.running_positions(jobs.load_statements(spark, tables)).collect()}
    want = {k: (before.get(k, (None, None)), v, k not in before) for k, v in after.items() if before.get(k) != v}
    got = {(r.account_id, r.instrument, r.activity_date): ((r.old_quantity, r.old_investment), (r.new_quantity, r.new_investment), r.is_new)
           for r in jobs.restated_positions(spark, tables).collect()}
    assert got == want


def test_position_history_is_running_positions_of_one_symbol_in_order(spark, tables):
    ledger = Tables(spark, tables).ledger
    symbol = jobs.busiest_stock(ledger)
    got = [tuple(r) for r in jobs.position_history(spark, tables).collect()]
    assert got == sorted(got, key=lambda r: (r[0], r[2]))
    assert sorted(got, key=repr) == sorted((tuple(r) for r in A.running_positions(ledger).where(F.col("instrument") == symbol).collect()), key=repr)
