"""The yearly return that accounts have earned on the money paid into them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerledger.operators.accounts import portfolio_value
from brokerledger.operators.grouped_rows import walk_groups
from brokerledger.operators.reports import account_cash_summary, funding_rows

#: Rates of return that are looked for.
LOWEST, HIGHEST = -0.99, 10.0

FIELDS = "account_id long, final_value double, yearly_return double"


def rates(amounts: np.ndarray, years: np.ndarray, value: float, low: float = LOWEST, high: float = HIGHEST) -> list[float]:
    """Every rate at which ``amounts`` paid in ``years`` ago grow to ``value``.

    Deposits and withdrawals each grow with the rate, which bounds both the
    difference sought and its slope over any range of rates. Ranges are halved
    until they hold no solution or the difference only rises or only falls.
    """
    running = years > 0
    value = value - amounts[~running].sum()
    amounts, years = amounts[running] / (abs(value) or 1.0), years[running]
    value = float(np.sign(value))
    if not amounts.any():
        return []
    paid, drawn = amounts > 0, amounts < 0

    def sides(growth: float) -> np.ndarray:
        """What deposits and withdrawals have grown to, and how steeply they rise."""
        grown = np.abs(amounts) * growth**years
        return np.array([grown[paid].sum(), grown[drawn].sum() + value, (grown * years)[paid].sum(), (grown * years)[drawn].sum()])

    def off(growth: float) -> float:
        into, out, *_ = sides(growth)
        return into - out

    found, ranges = [], [(1 + low, 1 + high)]
    while ranges:
        a, b = ranges.pop()
        at_a, at_b = sides(a), sides(b)
        if at_b[0] < at_a[1] or at_a[0] > at_b[1]:
            continue
        if at_a[2] >= at_b[3] or at_b[2] <= at_a[3] or b - a < 1e-9:
            start, end = off(a), off(b)
            if start * end <= 0:
                while b - a > 1e-13 * b:
                    middle = (a + b) / 2
                    if middle in (a, b):
                        break
                    a, b = (middle, b) if off(middle) * start > 0 else (a, middle)
                found.append((a + b) / 2 - 1)
            continue
        ranges += [(a, (a + b) / 2), ((a + b) / 2, b)]
    found.sort()
    return [r for i, r in enumerate(found) if not i or r - found[i - 1] > 1e-10]


def _solve(flows: Iterator[dict]) -> Iterator[tuple]:
    """One account's flows by day, with its final value in each row."""
    flows = list(flows)
    value, rate = flows[0]["final_value"], None
    paid = [f for f in flows if f["amount"] is not None]
    if value is not None and paid:
        found = rates(np.array([float(f["amount"]) for f in paid]), np.array([f["days"] / 365 for f in paid]), value)
        rate = round(found[0], 8) if len(found) == 1 else None
    yield flows[0]["account_id"], value, rate


def money_weighted_return(ledger: DataFrame) -> DataFrame:
    """What each account is worth, and the yearly rate at which its deposits and withdrawals grow to that.

    The rate is NULL where a holding has no known price, where no rate fits,
    and where several do. Flows are summed by day first, so an account brings
    one row a day at most.
    """
    worth = portfolio_value(ledger).groupBy("account_id").agg(
        F.when(F.count("market_value") == F.count(F.lit(1)), F.sum("market_value")).alias("holdings"), F.lit(True).alias("holds")
    )
    cash = F.coalesce(F.col("net_cash").cast("double"), F.lit(0.0))
    holdings = F.when(F.col("holds"), F.col("holdings")).otherwise(0.0)
    values = account_cash_summary(ledger).join(worth, "account_id", "left").select("account_id", (cash + holdings).alias("final_value"))
    last = ledger.agg(F.max("activity_date").alias("last"))
    flows = (
        ledger.where(funding_rows() & F.col("amount").isNotNull())
        .groupBy("account_id", "activity_date")
        .agg(F.sum("amount").alias("amount"))
        .crossJoin(F.broadcast(last))  # a single row
        .select("account_id", F.datediff("last", "activity_date").alias("days"), "amount")
    )
    return walk_groups(values.join(flows, "account_id", "left"), ["account_id"], ["days"], _solve, FIELDS)
