"""Lots matched share by share in plain Python; account reports on small built tables."""

from __future__ import annotations

import random
from collections import defaultdict, deque
from datetime import date, timedelta
from decimal import Decimal

import pytest

from brokerledger.operators import accounts, lots
from brokerledger.schema import LEDGER_SCHEMA

START = date(2024, 1, 1)


def row(account, day, code, quantity, amount, instrument="ACME", description="ACME stock", price=None):
    when = START + timedelta(days=day)
    number = lambda v: None if v is None else Decimal(str(v))
    return (account, when, when, when, instrument, description, code, number(quantity), number(price), number(amount), None)


def share_by_share(rows, opens, closes):
    """Units of one key matched one at a time: {(open_date, close_date): units}; no opening date where none was open."""
    days = defaultdict(lambda: [0, 0])
    for r in rows:
        if r[7] is not None and r[7] > 0:
            days[r[1]][0] += int(r[7]) if r[6] in opens else 0
            days[r[1]][1] += int(r[7]) if r[6] in closes else 0
    held, matched = deque(), defaultdict(int)
    for day in sorted(days):
        held.extend([day] * days[day][0])
        for _ in range(days[day][1]):
            matched[held.popleft() if held else None, day] += 1
    return dict(matched)


def test_gains_equal_matching_share_by_share(spark):
    r = random.Random(1)
    rows = [
        row(r.randint(1, 3), r.randint(0, 25), r.choice(["Buy", "Sell", "Sell", "sell", "CDIV"]), r.choice([1, 2, 5, 9, 0, None]), r.choice([-30, 12.5, 40, None]))
        for _ in range(400)
    ]
    found = lots.realized_gains(spark.createDataFrame(rows + rows[:9], LEDGER_SCHEMA)).collect()
    for account in (1, 2, 3):
        own = [x for x in rows + rows[:9] if x[0] == account]
        assert {(f.buy_date, f.sell_date): int(f.quantity) for f in found if f.account_id == account} == share_by_share(own, ["Buy"], ["Sell"])

        def lot(code, day):
            same = [x for x in own if x[6] == code and x[1] == day and x[7]]
            return float(sum(x[9] or 0 for x in same)), float(sum(x[7] for x in same))

        for f in (f for f in found if f.account_id == account):
            amount, quantity = lot("Sell", f.sell_date)
            assert f.proceeds == pytest.approx(amount * float(f.quantity) / quantity)
            if f.buy_date is None:
                assert f.cost is None and f.gain is None
            else:
                amount, quantity = lot("Buy", f.buy_date)
                assert f.cost == pytest.approx(-amount * float(f.quantity) / quantity)
                assert f.gain == pytest.approx(f.proceeds - f.cost)


def test_option_round_trips_equal_matching_one_at_a_time(spark):
    r = random.Random(2)
    rows = []
    for _ in range(300):
        code = r.choice(["BTO", "STO", "BTC", "STC", "OEXP", "OASGN", "bto"])
        name = "ACME 6/21/2024 Call $41.00"
        rows.append(row(1, r.randint(0, 30), code, r.choice([1, 2, 3, None]), r.choice([100, -50, None]), description=f"Option Expiration for {name}" if code == "OEXP" else name))
    found = lots.option_round_trips(spark.createDataFrame(rows, LEDGER_SCHEMA)).collect()
    for side, opens, closes in (("long", ["BTO"], ["STC", "OEXP", "OASGN"]), ("short", ["STO"], ["BTC", "OEXP", "OASGN"])):
        expected = {k: n for k, n in share_by_share(rows, opens, closes).items() if k[0] is not None}
        assert {(f.open_date, f.close_date): int(f.quantity) for f in found if f.side == side} == expected
    assert {f.contract for f in found} == {name}


def test_income_by_year_counts_earlier_purchases(spark):
    rows = [
        row(1, 0, "Buy", 10, -100), row(1, 400, "Sell", 4, 60), row(1, 401, "CDIV", None, 5), row(1, 402, "CDIV", None, None),
        row(1, 10, "INT", None, 1.5, instrument=""), row(2, 5, "Sell", 2, 20), row(2, 6, "STO", 1, 30), row(2, 7, "OEXP", 1, None),
    ]
    found = accounts.annual_income(spark.createDataFrame(rows, LEDGER_SCHEMA)).collect()
    assert sorted([tuple(None if v is None else float(v) for v in f) for f in found]) == [
        (1, 2024, None, None, None, None, 1.5, None), (1, 2025, 20.0, None, None, 5.0, None, None), (2, 2024, None, 20.0, 30.0, None, None, None)
    ]


def test_portfolio_value(spark):
    rows = [
        row(1, 0, "Buy", 10, -100, price=10), row(2, 3, "Buy", 1, -12, price=12), row(2, 3, "Sell", 1, 14, price=14), row(1, 4, "Buy", 1, None),
        row(1, 0, "CDIV", None, 7, instrument="DULL"), row(1, 0, "Buy", 2, -8, instrument="DARK"), row(1, 0, "ACH", None, 500, instrument=""),
    ]
    found = {(f.account_id, f.instrument): tuple(None if v is None else float(v) for v in f[2:]) for f in accounts.portfolio_value(spark.createDataFrame(rows, LEDGER_SCHEMA)).collect()}
    assert found == {
        (1, "ACME"): (11, 13, 143, -100, 43), (2, "ACME"): (0, 13, 0, 2, 2), (1, "DULL"): (0, None, 0, 7, 7), (1, "DARK"): (2, None, None, -8, None)
    }


FILES = "file_id long, account_id long, period_start date, period_end date"
MANUAL = "entry_id long, account_id long, activity_date date"


def test_statement_gaps_equal_a_count_of_days(spark):
    r = random.Random(3)
    day = lambda n: START + timedelta(days=n)
    files = [(i, r.randint(1, 4), day(a), day(a + r.randint(-2, 12))) for i, a in enumerate(r.randint(0, 150) for _ in range(60))]
    bad = {3, 7, 20}
    manual = [(i, r.randint(1, 4), day(r.randint(0, 170))) for i in range(200)]
    found = accounts.statement_gaps(
        spark.createDataFrame(files + files[:5], FILES), spark.createDataFrame([(b,) for b in bad], "file_id long"), spark.createDataFrame(manual, MANUAL)
    ).collect()
    expected = set()
    for account in range(1, 5):
        covered = {d for i, a, lo, hi in files if a == account and i not in bad for d in range(lo.toordinal(), hi.toordinal() + 1)}
        missing = [d for d in range(min(covered), max(covered)) if d not in covered]
        for first in (d for d in missing if d - 1 in covered):
            last = first
            while last + 1 not in covered:
                last += 1
            n = sum(a == account and first <= d.toordinal() <= last for _, a, d in manual)
            expected.add((account, date.fromordinal(first), date.fromordinal(last), last - first + 1, n))
    assert {tuple(f) for f in found} == expected and len(found) == len(expected)


def test_unconfirmed_entries(spark):
    records = spark.createDataFrame([row(1, 5, "Buy", 2, -20, price=10), row(1, 6, "CDIV", None, 3)], LEDGER_SCHEMA)
    entries = [
        row(1, 5, "Buy", 2, -20, price=10),  # shown as it is
        row(1, 5, "Buy", 2, 20, price=10),  # keyed in with the wrong sign
        row(1, 6, "CDIV", None, 3), row(1, 7, "Sell", 1, 5), row(1, 60, "Sell", 1, 5), row(2, 5, "Buy", 2, -20, price=10),
    ]
    typed = spark.createDataFrame([(i, *e) for i, e in enumerate(entries)], "entry_id long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LEDGER_SCHEMA))
    files = spark.createDataFrame([(1, 1, START, date(2024, 1, 31)), (2, 2, START, date(2024, 1, 31))], FILES)
    found = accounts.unconfirmed_entries(typed, records, files, spark.createDataFrame([(2,)], "file_id long")).collect()
    assert sorted((f.entry_id, f.similar_record) for f in found) == [(1, True), (3, False)]
