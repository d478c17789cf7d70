"""Splits, wash sales and returns against share-by-share and year-by-year reckoning."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from brokerledger.operators import lots
from brokerledger.operators.returns import money_weighted_return, rates
from brokerledger.operators.splits import split_adjusted_positions
from brokerledger.operators.wash_sales import wash_sales
from brokerledger.schema import LEDGER_SCHEMA
from test_lots_and_accounts import START, row


def split_rows(r: random.Random, account: int) -> list[tuple]:
    """Invented trades and splits of one holding."""
    rows = [row(account, r.randint(0, 60), r.choice(["Buy", "Buy", "Sell", "buy"]), r.choice([3, 6, 12, None]), r.choice([-30, 12.5, None])) for _ in range(50)]
    for _ in range(3):
        day, kind = r.randint(5, 60), r.randint(0, 3)
        if kind == 0:
            n, m = r.choice([(1, 3), (2, 1), (3, 2)])
            rows += [row(account, day, "SPR", 1, None, description=f"ACME|Split {n}:{m}"), row(account, day, "SPR", 5, None, description=f"ACME Split {2 * n}:{2 * m} x")]
        elif kind == 1:
            rows += [row(account, day, "SPR", 5, None, description=d) for d in ("Split 0:3", "split 1:2", "Split", "Split 1:2")[: r.randint(1, 4)]]
        elif kind == 2:  # the shares held, as far as the trades before tell, and two that replace them
            held = sum((x[7] or 0) * (-1 if x[6] == "Sell" else 1) for x in rows if x[6] in ("Buy", "Sell") and x[1] < START + timedelta(days=day))
            rows += [row(account, day, "SPR", q, None, description="Reverse") for q in (abs(held), 7, 2, None)]
        else:
            rows.append(row(account, day, "SPR", None, None, description="Spin"))
    return rows


def plain_positions(rows: list[tuple]) -> dict:
    """Positions of one holding, day by day."""
    import re

    held, invested, unread, found = 0.0, 0.0, False, {}
    for day in sorted({x[1] for x in rows}):
        today = [x for x in rows if x[1] == day]
        splits = [x for x in today if x[6] == "SPR"]
        if splits:
            told = {int(m[1]) / int(m[2]) for x in splits if (m := re.search(r"Split (\d+):(\d+)", x[5])) and int(m[1]) and int(m[2])}
            quantities = [float(x[7]) if x[7] is not None else None for x in splits]
            if told:
                for ratio in sorted(told):
                    held *= ratio
            elif len(splits) > 1 and sum(q == round(abs(held), 8) for q in quantities) == 1:
                held = (-1 if held < 0 else 1) * (sum(q or 0 for q in quantities) - abs(held))
            else:
                unread = True
        trades = [x for x in today if x[6] in ("Buy", "Sell")]
        if trades:
            held += float(sum((x[7] or 0) * (-1 if x[6] == "Sell" else 1) for x in trades))
            invested += float(sum(x[9] or 0 for x in trades))
            found[day] = (round(held, 8), invested, unread)
    return found


def test_positions_across_splits(spark):
    made = {account: split_rows(random.Random(account), account) for account in range(40)}
    made[99] = [row(99, 1, "Buy", 3, -30), row(99, 4, "Sell", 3, 33)]
    found = defaultdict(dict)
    for f in split_adjusted_positions(spark.createDataFrame([x for rows in made.values() for x in rows], LEDGER_SCHEMA)).collect():
        found[f.account_id][f.activity_date] = (f.quantity, float(f.net_investment), f.unread_split)
        assert f.avg_price == (pytest.approx(float(f.net_investment) / f.quantity) if f.quantity else None)
    for account, rows in made.items():
        expected = plain_positions(rows)
        assert set(found[account]) == set(expected)
        for day, (quantity, *rest) in expected.items():
            assert found[account][day] == (pytest.approx(quantity, abs=1e-7), *rest), (account, day)


def plain_wash_sales(lots: list) -> dict:
    """Shares of one holding replaced one at a time."""
    shares = [[x.buy_date, x.sell_date or date.max, False] for x in lots if x.buy_date for _ in range(int(x.quantity))]
    shares.sort(key=lambda s: s[:2])
    found = {}
    for loss in sorted((x for x in lots if x.gain is not None and x.gain < 0), key=lambda x: (x.sell_date, x.buy_date)):
        replaced = 0
        for share in shares:
            near = abs((share[0] - loss.sell_date).days) <= 30
            if replaced < loss.quantity and not share[2] and near and share[0] != loss.buy_date and share[1] > loss.sell_date:
                share[2], replaced = True, replaced + 1
        if replaced:
            found[loss.buy_date, loss.sell_date] = (replaced, round(-loss.gain * replaced / float(loss.quantity), 8))
    return found


def test_wash_sales_equal_replacing_share_by_share(spark):
    r = random.Random(7)
    rows = [row(r.randint(1, 8), r.randint(0, 200), r.choice(["Buy", "Sell"]), r.randint(1, 9), r.randint(20, 99), instrument=r.choice("AB")) for _ in range(900)]
    rows = [(*x[:9], -x[9] if x[6] == "Buy" else x[9], None) for x in rows]
    ledger = spark.createDataFrame(rows, LEDGER_SCHEMA)
    found, held = defaultdict(dict), defaultdict(list)
    for f in wash_sales(ledger).collect():
        found[f.account_id, f.instrument][f.buy_date, f.sell_date] = (int(f.replaced_quantity), pytest.approx(f.disallowed_loss))
    for x in lots.stock_lots(ledger).collect():
        held[x.account_id, x.instrument].append(x)
    assert sum(map(len, found.values())) > 50
    assert {k: v for k in held if (v := plain_wash_sales(held[k]))} == found
    assert wash_sales(ledger.limit(0)).collect() == []


def test_every_rate_is_found():
    r = np.random.default_rng(2)
    grid = np.concatenate([np.linspace(0.0101, 1, 40_000), np.linspace(1, 10.999, 40_000)[1:]])
    several = 0
    for _ in range(300):
        n = r.integers(1, 8)
        amounts, years = r.integers(-100, 140, n).astype(float), r.integers(0, 3000, n) / 365
        value = float(r.integers(-50, 300))
        off = (amounts[:, None] * grid ** years[:, None]).sum(axis=0) - value
        crossings = int((off[1:] * off[:-1] < 0).sum())
        found = rates(amounts, years, value)
        assert len(found) >= crossings and len(found) - crossings in (0, 1, 2)
        for rate in found:
            assert abs((amounts * (1 + rate) ** years).sum() - value) < 1e-6 * (np.abs(amounts) * (1 + rate) ** years).sum()
        several += len(found) > 1
    assert several > 5


def test_returns_of_accounts(spark):
    deposit = lambda account, day, amount: row(account, day, "ACH", None, amount, instrument="", description="ACH Deposit" if amount > 0 else "ACH Withdrawal")
    rows = [
        deposit(1, 0, 100), row(1, 365, "INT", None, 10, instrument=""),  # a year at 10 %
        deposit(2, 0, 50), deposit(2, 0, 50), row(2, 1, "Buy", 1, -100, instrument="DARK"),  # no price
        row(3, 2, "INT", None, 5, instrument=""),  # nothing paid in
        deposit(4, 0, 100), row(4, 9, "Buy", 1, -50, price=50), row(5, 365, "Sell", 1, 71, price=71),
    ]
    found = {f.account_id: (f.final_value, f.yearly_return) for f in money_weighted_return(spark.createDataFrame(rows, LEDGER_SCHEMA)).collect()}
    assert found == {1: (110, 0.1), 2: (None, None), 3: (5, None), 4: (121, 0.21), 5: (0, None)}
