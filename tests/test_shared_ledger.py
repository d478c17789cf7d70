"""Stored reports on a ledger that several jobs write to, and scheduled loads that stop halfway."""

from __future__ import annotations

import datetime as dt

import pytest

from brokerledger.operators import analytics as A
from brokerledger.operators import reports as R
from brokerledger.plans import jobs
from brokerledger.plans.books import open_ledger
from brokerledger.sources.tables import Tables

from helpers import spark_rows


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.001"


def test_streamed_reports_show_what_other_jobs_added(spark, tables, tmp_path):
    folder = str(tmp_path)
    jobs.stream_current_positions(spark, tables, ledger_dir=folder)
    jobs.stream_manual_entries(spark, tables, ledger_dir=folder)
    jobs.load_statements(spark, tables, ledger_dir=folder)
    streamed = {
        A.daily_activity: jobs.stream_daily_activity,
        A.running_positions: jobs.stream_running_positions,
        A.current_positions: jobs.stream_current_positions,
        R.account_cash_summary: jobs.stream_account_cash_summary,
    }
    for report, stream in streamed.items():
        found = spark_rows(stream(spark, tables, ledger_dir=folder))
        ledger = open_ledger(spark, folder, [Tables(spark, tables).path("ledger_entries")]).read()
        assert found == spark_rows(report(ledger)), stream.__name__


def test_a_scheduled_load_that_stopped_gives_its_whole_output(spark, tables, tmp_path, monkeypatch):
    since = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    whole = spark_rows(jobs.load_arrivals_since(spark, tables, since))
    assert whole
    load = jobs._load

    def stop_after_append(*args):
        load(*args)
        raise KeyboardInterrupt

    monkeypatch.setattr(jobs, "_load", stop_after_append)
    with pytest.raises(KeyboardInterrupt):
        jobs.load_arrivals_since(spark, tables, since, ledger_dir=str(tmp_path))
    monkeypatch.undo()
    assert spark_rows(jobs.load_arrivals_since(spark, tables, since, ledger_dir=str(tmp_path))) == whole
    assert jobs.load_arrivals_since(spark, tables, ledger_dir=str(tmp_path)).count() == 0
