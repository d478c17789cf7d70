"""Edge cases on small ledgers built here; every row is made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from brokerledger.operators import analytics as A
from brokerledger.operators import ledger as L
from brokerledger.schema import LEDGER_SCHEMA

D = dt.date(2023, 3, 1)
MANUAL_SCHEMA = (
    "entry_id bigint, account_id bigint, activity_date date, process_date date, settle_date date, "
    "instrument string, description string, trans_code string, quantity decimal(18,6), "
    "price decimal(18,4), amount decimal(18,2), entered_at timestamp"
)


def _ledger(spark, rows):
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def _row(code, qty, amount, instrument="ACME", day=D, source="Report"):
    return (1, day, day, day, instrument, "Acme Corp|CUSIP: 000000AA1", code, Decimal(qty), Decimal("10.0000"), Decimal(amount), source)


def test_upper_case_sell_is_not_a_stock_trade(spark):
    ledger = _ledger(spark, [_row("Buy", "10", "-100.00"), _row("SELL", "4", "40.00")])
    kinds = {r.trans_code: r.trade_type for r in A.daily_activity(ledger).collect()}
    assert kinds == {"Buy": "stocks", "SELL": None}
    signed = {r.trans_code: r.signed_quantity for r in ledger.select("trans_code", A.signed_quantity().alias("signed_quantity")).collect()}
    assert signed["SELL"] == Decimal("-4")
    (pos,) = A.running_positions(ledger).collect()
    assert pos.cumulative_total_quantity == Decimal("10") and pos.cumulative_total_investment == Decimal("-100.00")


def test_manual_entries_are_kept_as_given_and_conflicts_refused(spark):
    ledger = _ledger(spark, [_row("Buy", "10", "-100.00")])
    at = dt.datetime(2023, 3, 2, 9, 0)
    entries = spark.createDataFrame(
        [
            # Same key as the stored row: refused.
            (1, 1, D, None, None, "ACME", "Acme Corp|CUSIP: 000000AA1", "Buy", Decimal("10"), Decimal("10.0000"), Decimal("-100.00"), at),
            # A Buy with a positive amount is stored as given.
            (2, 1, D, None, None, "ACME", "Acme Corp|CUSIP: 000000AA1", "Buy", Decimal("5"), Decimal("10.0000"), Decimal("50.00"), at),
            # Submitted twice minutes apart: the later one is refused.
            (4, 1, D, None, None, "", "Interest", "INT", None, None, Decimal("1.25"), at + dt.timedelta(minutes=3)),
            (3, 1, D, None, None, "", "Interest", "INT", None, None, Decimal("1.25"), at),
        ],
        MANUAL_SCHEMA,
    )
    status = {r.entry_id: (r.status, r.in_ledger) for r in L.manual_entry_status(entries, ledger).collect()}
    assert status == {1: ("skipped", True), 2: ("added", False), 3: ("added", False), 4: ("skipped", False)}
    after = L.add_manual(ledger, entries).collect()
    assert len(after) == 3
    positive = [r for r in after if r.amount == Decimal("50.00")]
    assert positive[0].source == "Manual" and positive[0].trans_code == "Buy"


def test_text_is_compared_exactly(spark):
    stored = _ledger(spark, [_row("Buy", "1", "-10.00", instrument="ACME")])
    entries = spark.createDataFrame(
        [
            (1, 1, D, None, None, "ACME ", "Acme Corp|CUSIP: 000000AA1", "Buy", Decimal("1"), Decimal("10.0000"), Decimal("-10.00"), dt.datetime(2023, 3, 2)),
            (2, 1, D, None, None, "ACME", "Acme Corp|CUSIP: 000000AA1", "buy", Decimal("1"), Decimal("10.0000"), Decimal("-10.00"), dt.datetime(2023, 3, 2)),
        ],
        MANUAL_SCHEMA,
    )
    status = {r.entry_id: r.status for r in L.manual_entry_status(entries, stored).collect()}
    assert status == {1: "added", 2: "added"}


def test_violations_and_repair(spark):
    a = _row("Buy", "1", "-10.00")
    b = a[:2] + (dt.date(2023, 3, 9),) + a[3:]
    ledger = _ledger(spark, [a, b, a])
    (v,) = L.violations(ledger).collect()
    assert v.violation == "duplicate_key" and v.n_rows == 3
    repaired = L.repair(ledger)
    (kept,) = repaired.where("NOT removed").collect()
    assert kept.process_date == D and repaired.where("removed").count() == 2
