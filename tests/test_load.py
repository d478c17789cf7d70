"""Statement loads: de-duplication against the ledger and within the batch, reruns."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from brokerledger.operators.validate import check_records, normalize
from brokerledger.plans import jobs, load
from brokerledger.plans.load import BATCH_ORDER, StatementBatch, journal, load_statements, staged_records
from brokerledger.plans.store import LedgerTable, new_run_dir, write_table
from brokerledger.schema import KEY, LEDGER_COLUMNS
from brokerledger.sources.statements import unreadable_files
from brokerledger.sources.tables import Tables

from golden import FILE_ID, STATEMENT, statement_batch


def _empty_ledger(spark, run):
    return LedgerTable(spark, [], f"{run}/ledger_appends")


def test_golden_load_into_empty_ledger(spark):
    run = new_run_dir(spark, "test")
    ledger = _empty_ledger(spark, run)
    result = load_statements(spark, statement_batch(spark), ledger, f"{run}/load", "first")
    rows = ledger.read().collect()
    assert len(rows) == 17
    assert {r.source for r in rows} == {"Report"}
    (sto,) = [r for r in rows if r.trans_code == "STO"]
    assert sto.settle_date == dt.date(2023, 1, 6)
    assert result.skipped.count() == 1
    assert result.quarantine.count() == 0
    # Loading the same statement again, as a new load, adds nothing.
    again = load_statements(spark, statement_batch(spark), ledger, f"{run}/load2", "second")
    assert again.added.count() == 0
    assert ledger.read().count() == 17


def test_rerun_of_same_load_id_replaces_its_rows(spark):
    run = new_run_dir(spark, "test")
    ledger = _empty_ledger(spark, run)
    load_statements(spark, statement_batch(spark), ledger, f"{run}/load", "same")
    load_statements(spark, statement_batch(spark), ledger, f"{run}/load", "same")
    assert ledger.read().count() == 17


def test_rejected_records_are_quarantined(spark):
    bad = STATEMENT.rstrip("\n") + (
        '\n"2/30/2023","1/3/2023","1/3/2023","X","d","Buy","1","$1.00","($1.00)"'
        '\n"1/3/2023","1/3/2023","1/3/2023","X","d","Buy","1","$1.00","n/a"'
        '\n"1/3/2023","1/3/2023","1/3/2023","X","d","Buy","1","$1.00"\n'
    )
    run = new_run_dir(spark, "test")
    ledger = _empty_ledger(spark, run)
    result = load_statements(spark, statement_batch(spark, {FILE_ID: bad}), ledger, f"{run}/load", "x")
    reasons = sorted(r.reject_reason for r in result.quarantine.collect())
    assert reasons == ["bad activity_date", "bad amount", "short record"]
    assert ledger.read().count() == 17


def _key_tuple(r):
    return tuple(r[c] for c in KEY)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_load_statements_matches_brute_force(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    t = Tables(spark, tables)
    got = jobs.load_statements(spark, tables).collect()
    stored = t.ledger.collect()
    # Brute force in Python over the typed records: first record per key in
    # batch order, kept when no stored row holds the key.
    batch = StatementBatch(files=t.files, rows=t.rows, texts=t.texts)
    checked = check_records(batch.records(), t.files).where(F.col("reject_reason").isNull())
    typed = sorted(
        checked.select(*BATCH_ORDER, *LEDGER_COLUMNS).collect(),
        key=lambda r: tuple((x is None, x) for x in (r.received_at, r.file_id, r.record_no)),
    )
    seen = {_key_tuple(r) for r in stored}
    added = []
    for r in typed:
        k = _key_tuple(r)
        if k not in seen:
            seen.add(k)
            added.append(tuple(r[c] for c in LEDGER_COLUMNS))
    want = sorted([tuple(r) for r in stored] + added, key=repr)
    assert sorted([tuple(r) for r in got], key=repr) == want


def test_load_is_idempotent_on_tables(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    t = Tables(spark, tables)
    run = new_run_dir(spark, "test")
    ledger = LedgerTable(spark, [t.path("ledger_entries")], f"{run}/ledger_appends")
    batch = StatementBatch(files=t.files, rows=t.rows, texts=t.texts)
    first = load_statements(spark, batch, ledger, f"{run}/a", "a")
    assert first.added.count() > 0
    second = load_statements(spark, batch, ledger, f"{run}/b", "b")
    assert second.added.count() == 0


def test_texts_are_read_once_for_records_and_unreadable_files(spark, monkeypatch):
    """The unreadable texts are made up; one text and one register row come twice."""
    fine = statement_batch(spark, {1: STATEMENT, 2: 'a\n"open', 3: 'a\n"x"y,1', 4: ""})
    texts = fine.texts.unionByName(spark.createDataFrame([(2, 'a\n"open'), (8, None), (9, '"'), (None, '"')], fine.texts.schema))
    batch = StatementBatch(files=fine.files.unionByName(fine.files.where("file_id = 3")), texts=texts)
    given = []
    monkeypatch.setattr(load, "unreadable_files", lambda texts, files: given.append(texts) or unreadable_files(texts, files))
    run = new_run_dir(spark, "test")
    result = load_statements(spark, batch, _empty_ledger(spark, run), f"{run}/load", "x")
    want = sorted(unreadable_files(texts, batch.files).collect(), key=repr)
    assert [r.file_id for r in want] == [2, 2, 3, 3, 9, None]
    assert sorted(result.unreadable.collect(), key=repr) == want
    assert {r.file_id for r in result.journal.collect()} == {1}
    read = given[0].inputFiles()
    assert read and all("/load/staged/" in f for f in read)


def test_load_into_an_empty_ledger_compares_with_no_stored_rows(spark):
    run = new_run_dir(spark, "test")
    staged = write_table(staged_records(statement_batch(spark)).drop("unreadable"), f"{run}/staged")
    plan = journal(staged, _empty_ledger(spark, run).read())._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" in plan and "Join" not in plan


def test_normalize_keeps_text_exactly(spark):
    batch = statement_batch(spark)
    rows = normalize(check_records(batch.records(), batch.files)).collect()
    assert len(rows) == 18
    buys = [r for r in rows if r.trans_code == "Buy" and r.instrument == "BOLT"]
    assert buys[0].quantity == Decimal("0.250001") and buys[0].amount == Decimal("-10.00")
    assert buys[0].description == "Bolt Inc|CUSIP: 000000BB2"
