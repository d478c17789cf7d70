"""Reports over the ledger loaded from the invented golden statement."""

from __future__ import annotations

import datetime as dt
import itertools
from decimal import Decimal

import pytest

from brokerledger.operators import analytics as A
from brokerledger.operators import reports as R
from brokerledger.plans.load import load_statements
from brokerledger.plans.store import LedgerTable, new_run_dir

from golden import ACCOUNT, statement_batch


@pytest.fixture(scope="module")
def ledger(spark):
    run = new_run_dir(spark, "test")
    table = LedgerTable(spark, [], f"{run}/ledger_appends")
    load_statements(spark, statement_batch(spark), table, f"{run}/load", "golden")
    return table.read().cache()


def test_running_positions(ledger):
    rows = sorted(
        (r.instrument, r.activity_date, r.cumulative_total_quantity, r.cumulative_total_investment)
        for r in A.running_positions(ledger).collect()
    )
    assert rows == [
        ("ACME", dt.date(2023, 1, 3), Decimal("35"), Decimal("-3570.02")),
        ("ACME", dt.date(2023, 1, 20), Decimal("-65"), Decimal("8429.88")),
        ("BOLT", dt.date(2023, 1, 6), Decimal("0.250001"), Decimal("-10.00")),
    ]


def test_last_running_position_equals_position_as_of_end(ledger):
    last = {
        r.instrument: (r.cumulative_total_quantity, r.cumulative_total_investment)
        for r in A.running_positions(ledger).collect()
        if r.activity_date == max(x.activity_date for x in A.running_positions(ledger).where(f"instrument = '{r.instrument}'").collect())
    }
    now = {r.instrument: (r.quantity, r.net_investment) for r in A.positions_as_of(ledger).collect()}
    assert last == now


def test_daily_activity_of_buys(ledger):
    (row,) = [
        r for r in A.daily_activity(ledger).collect()
        if r.instrument == "ACME" and r.trans_code == "Buy" and r.activity_date == dt.date(2023, 1, 3)
    ]
    assert row.quantity == Decimal("40") and row.amount == Decimal("-4120.00")
    assert row.price == pytest.approx(102.0)
    assert row.trade_type == "stocks"


def _summary(ledger, since):
    return {r.instrument: (r.stock_net_value, r.stocks_net_quantity, r.options_net_value) for r in A.summary_since(ledger, since).collect()}


def test_summary_since(ledger):
    assert _summary(ledger, dt.date(2023, 1, 1))["ACME"] == (Decimal("8429.88"), Decimal("-65"), Decimal("69.97"))
    assert _summary(ledger, dt.date(2023, 1, 5))["ACME"] == (Decimal("11999.90"), Decimal("-100"), Decimal("-80.00"))
    # Instruments with only one side, and periods with only one side, give no row.
    assert "BOLT" not in _summary(ledger, dt.date(2023, 1, 1))
    assert "PEACH" not in _summary(ledger, dt.date(2023, 1, 1))
    assert _summary(ledger, dt.date(2023, 1, 6)) == {}


def test_net_funding_is_selected_by_description(ledger):
    (row,) = R.net_funding(ledger).collect()
    assert row.account_id == ACCOUNT and row.net_amount == Decimal("3800.00")


def test_missing_amounts_skip_or_propagate(ledger):
    skip = {r.instrument: r.net_amount for r in R.non_stock_cash(ledger).collect()}
    propagate = {r.instrument: r.net_amount for r in R.non_stock_cash(ledger, missing="propagate").collect()}
    assert skip["ACME"] == Decimal("96.97")
    assert propagate["ACME"] is None
    cash = {r.instrument: r.net_amount for r in R.net_cash(ledger).collect()}
    assert cash["ACME"] == Decimal("8526.87")
    since = {r.instrument: r.net_amount for r in R.net_cash(ledger, dt.date(2023, 1, 17)).collect()}
    assert since["ACME"] == Decimal("12026.90")


def test_option_premium_and_stock_totals(ledger):
    prem = {r.instrument: r.net_amount for r in R.option_premium(ledger).collect()}
    assert prem["ACME"] == Decimal("69.97")
    assert prem["BOLT"] is None
    totals = {r.instrument: tuple(r)[2:] for r in R.stock_totals(ledger).collect()}
    assert totals["ACME"] == (Decimal("8429.88"), Decimal("145"))


def test_trade_types(ledger):
    types = [r.trade_type for r in A.daily_activity(ledger).collect()]
    assert types.count("stocks") == 4 and types.count("options") == 4 and types.count(None) == 8


def test_month_end_positions_equal_last_running_position_of_month(spark, data_dir):
    from brokerledger.sources.tables import Tables

    ledger = Tables(spark, f"{data_dir}/odd").ledger
    days = A.running_positions(ledger).collect()
    last = {}
    for r in sorted(days, key=lambda r: r.activity_date):
        month = (r.account_id, r.instrument, r.activity_date.year, r.activity_date.month)
        last[month] = (r.cumulative_total_quantity, r.cumulative_total_investment)
    got = {
        (r.account_id, r.instrument, r.month_end.year, r.month_end.month): (r.cumulative_total_quantity, r.cumulative_total_investment)
        for r in A.month_end_positions(ledger).collect()
    }
    assert got == last


def test_month_end_positions_of_golden_statement(ledger):
    rows = sorted((r.instrument, r.month_end, r.cumulative_total_quantity, r.cumulative_total_investment) for r in A.month_end_positions(ledger).collect())
    assert rows == [
        ("ACME", dt.date(2023, 1, 31), Decimal("-65"), Decimal("8429.88")),
        ("BOLT", dt.date(2023, 1, 31), Decimal("0.250001"), Decimal("-10.00")),
    ]


def test_final_cash_balance_equals_net_cash(spark, data_dir):
    from brokerledger.sources.tables import Tables

    ledger = Tables(spark, f"{data_dir}/odd").ledger
    final = {}
    for r in sorted(R.cash_balance_history(ledger).collect(), key=lambda r: r.activity_date):
        final[r.account_id] = r.cash_balance
    want = {}
    for r in R.net_cash(ledger).collect():
        if r.net_amount is not None:
            want[r.account_id] = want.get(r.account_id, Decimal(0)) + r.net_amount
    assert final == want


def test_cash_balance_of_golden_statement(ledger):
    rows = {r.activity_date: r.cash_balance for r in R.cash_balance_history(ledger).collect()}
    assert rows[dt.date(2023, 1, 3)] == Decimal("1429.98")
    assert rows[dt.date(2023, 1, 20)] == Decimal("13016.87")
    assert rows[dt.date(2023, 1, 24)] == Decimal("11812.87")


def test_option_contracts_of_golden_statement(ledger):
    rows = {r.contract: r for r in A.option_contracts(ledger).collect()}
    call = rows["ACME 1/20/2023 Call $120.00"]
    assert (call.opened, call.closed, call.net_premium, call.is_open) == (Decimal("1"), Decimal("1"), Decimal("149.97"), False)
    assert call.first_opened == dt.date(2023, 1, 4) and call.last_closed == dt.date(2023, 1, 20)
    put = rows["ACME 1/13/2023 Put $90.00"]
    assert (put.opened, put.closed, put.net_premium, put.is_open) == (Decimal("2"), Decimal("2"), Decimal("-80.00"), False)
    assert rows["PEACH 2/17/2023 Call $1,250.00"].is_open
    assert rows["PEACH 2/17/2023 Call $1,300.00"].net_premium == Decimal("-200.00")
    assert len(rows) == 4


def test_activity_totals_of_missing_and_repeated_values(spark):
    """Every level equals a plain count, where keys are NULL or blank and rows come twice."""
    rows = [(a, d, i, c, m) for a in (1, None) for d in (dt.date(2023, 1, 2), dt.date(2024, 1, 2), None) for i in ("ACME", "", None)
            for c, m in (("Buy", Decimal("-1.50")), ("Buy", Decimal("-1.50")), (None, None))]
    some = spark.createDataFrame(rows, "account_id long, activity_date date, instrument string, trans_code string, amount decimal(18,2)")
    names = ("account_id", "year", "instrument", "trans_code")
    want = {}
    for a, d, i, c, m in rows:
        for chosen in itertools.product((True, False), repeat=4):
            values = [v if use else None for v, use in zip((a, d and d.year, i, c), chosen)]
            count, amounts = want.setdefault((",".join(itertools.compress(names, chosen)), *values), (0, []))
            want[(",".join(itertools.compress(names, chosen)), *values)] = (count + 1, [*amounts, *([m] if m is not None else [])])
    got = R.activity_totals(some).collect()
    assert len(got) == len(want)
    assert {tuple(r)[:5]: tuple(r)[5:] for r in got} == {k: (n, sum(m) if m else None) for k, (n, m) in want.items()}
    assert R.activity_totals(some.where("false")).count() == 0


def test_activity_totals_never_hold_all_levels_in_one_aggregate(ledger):
    plan = R.activity_totals(ledger)._jdf.queryExecution().optimizedPlan().toString()
    levels = [line.count("], [") for line in plan.splitlines() if "Expand [[" in line]
    assert levels and max(levels) < 8
