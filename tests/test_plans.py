"""Physical plans: built-in expressions only, filters at the scan, no global sort."""

from __future__ import annotations

import pytest

from brokerledger.operators import analytics as A
from brokerledger.operators import reports as R
from brokerledger.plans import jobs
from brokerledger.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    """The plan as ``explain("formatted")`` prints it, with every scan's filters in full."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


READ_ONLY_JOBS = [
    "clean_dates", "clean_money", "clean_quantities", "clean_descriptions", "daily_activity",
    "running_positions", "positions_as_of", "summary_since", "summary_since_outer", "instrument_report",
    "account_cash_summary", "net_cash_since", "net_funding", "statement_scan_headerless",
    "statement_scan_ragged", "normalize_statements", "ledger_violations", "option_history",
]


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_evaluation(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


def test_symbol_filter_reaches_the_scan(spark, data_dir):
    ledger = Tables(spark, f"{data_dir}/sf0.001").ledger
    plan = _plan(A.running_positions(ledger, "S07"))
    assert "PushedFilters: [IsNotNull(instrument), EqualTo(instrument,S07)" in plan


def test_running_positions_sort_only_within_partitions(spark, data_dir):
    ledger = Tables(spark, f"{data_dir}/sf0.001").ledger
    plan = _plan(A.running_positions(ledger))
    assert "rangepartitioning" not in plan
    assert "hashpartitioning(account_id" in plan


def test_summary_since_has_no_join(spark, data_dir):
    ledger = Tables(spark, f"{data_dir}/sf0.001").ledger
    plan = _plan(A.summary_since(ledger, "2020-01-01"))
    assert "Join" not in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    ledger = Tables(spark, f"{data_dir}/sf0.001").ledger
    plan = _plan(R.net_funding(ledger))
    assert "ReadSchema: struct<account_id:bigint,instrument:string,description:string,amount:decimal(18,2)>" in plan


def test_load_reads_only_stored_keys_it_can_meet(spark, data_dir):
    from brokerledger.plans.load import StatementBatch, journal, staged_records
    from brokerledger.plans.store import new_run_dir, write_table

    t = Tables(spark, f"{data_dir}/sf0.001")
    staged = write_table(staged_records(StatementBatch(files=t.files, rows=t.rows)), new_run_dir(spark, "test"))
    plan = _formatted(journal(staged, t.ledger))
    assert "GreaterThanOrEqual(activity_date," in plan and "LessThanOrEqual(activity_date," in plan
    assert "LeftSemi" in plan
    assert plan.count("Window (") == 1
