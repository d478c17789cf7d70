"""Assignments paired with trades, and near repeats, against plain double loops."""

from __future__ import annotations

import random
import re
from collections import Counter
from decimal import Decimal

from brokerledger.operators.near_repeats import probable_duplicates
from brokerledger.operators.option_assignments import assigned_option_basis
from brokerledger.schema import LEDGER_SCHEMA
from test_lots_and_accounts import START, row

CALL, PUT, LATER = "ACME 1/19/2024 Call $1,855.00", "ACME 1/19/2024 Put $20.50", "ACME 2/16/2024 Call $1,855.00"


def trade(day, code, quantity, price, amount, description="ACME Option Assigned"):
    return row(1, day, code, quantity, amount, description=description, price=price)


def test_assignments_take_one_trade_each(spark):
    fills = [
        row(1, 1, "STO", 4, 400, description=CALL), row(1, 5, "BTC", 1, -50, description=CALL), row(1, 5, "OASGN", 2, None, description=CALL),
        row(1, 5, "OASGN", 2, None, description=LATER), row(1, 6, "OASGN", 1, None, description=PUT), row(1, 7, "OASGN", 3, None, description=PUT),
        row(1, 8, "OASGN", 0, None, description=PUT), row(1, 8, "OASGN", 1, None, description="ACME stock"),
    ]
    trades = [
        trade(5, "Sell", 200, 1855, 370999.95), trade(5, "Sell", 200, 1855, 370999.95), trade(5, "Sell", 200, 1855, 9, "ACME"),
        trade(6, "Buy", 100, 20.5, -2050.05), trade(6, "Buy", 100, 20.5, -2050.05), trade(7, "Buy", 100, 20.5, -2050.05),
    ]
    found = assigned_option_basis(spark.createDataFrame(fills, LEDGER_SCHEMA), spark.createDataFrame(trades, LEDGER_SCHEMA)).collect()
    figures = {(f.contract, (f.activity_date - START).days): (int(f.contracts), int(f.shares), float(f.trade_amount), f.premium, f.effective_price) for f in found}
    # Three of the four written calls were closed that day, two of them assigned.
    assert figures == {
        (CALL, 5): (2, 200, 370999.95, 200.0, 1855.99975), (LATER, 5): (2, 200, 370999.95, 0.0, 1854.99975), (PUT, 6): (1, 100, -2050.05, 0.0, -20.5005)
    }


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def similar(a: tuple, b: tuple) -> bool:
    """Rows as account, day, instrument, description, code, quantity, price, amount."""
    amounts = a[7] is b[7] is None or (None not in (a[7], b[7]) and abs(abs(a[7]) - abs(b[7])) <= Decimal("0.05"))
    digits = [re.sub("[^0-9]", "", x[3]) for x in (a, b)]
    return a[:3] == b[:3] and a[4:6] == b[4:6] and amounts and digits[0] == digits[1] and distance(a[3].lower(), b[3].lower()) <= 3


def test_near_repeats_equal_comparing_every_pair(spark):
    r = random.Random(4)
    texts = ["ACME stock", "acme stock", "ACMEstok", "ACME stock 12", "ACME stock 1 2", "x ACME stock 12", "BOLT preferred", ""]
    rows = [
        row(r.randint(1, 2), r.randint(0, 1), r.choice(["Buy", "Sell"]), r.choice([1, None]), r.choice([None, -10, 10.04, 10.05, 10.06, 9.95, 0, -0.05]), description=r.choice(texts), price=r.choice([5, 6, None]))
        for _ in range(300)
    ]
    keys = {(x[0], x[1], x[4], x[5], x[6], x[7], x[8], x[9]) for x in rows}
    expected = Counter({a: n for a in keys if (n := sum(a != b and similar(a, b) for b in keys))})
    found = {tuple(f)[:8]: f.n_similar for f in probable_duplicates(spark.createDataFrame(rows + rows[:50], LEDGER_SCHEMA)).collect()}
    assert len(expected) > 50 and found == expected


def test_real_repeated_fills_are_left_alone(spark):
    rows = [row(1, 1, "Buy", 1, -10)] * 5 + [row(1, 1, "Buy", 1, -10.06), row(1, 2, "Buy", 1, -10)]
    assert probable_duplicates(spark.createDataFrame(rows, LEDGER_SCHEMA)).collect() == []


def test_only_keys_beside_a_similar_amount_are_paired(spark):
    plan = probable_duplicates(spark.createDataFrame([row(1, 1, "Buy", 1, -10)], LEDGER_SCHEMA))._jdf.queryExecution().optimizedPlan().toString()
    joined = plan.count("Relation") + plan.count("LogicalRDD")
    assert joined > 1 and plan.count("lag(at") >= joined
