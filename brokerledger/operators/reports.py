"""Cash reports over the ledger, per account and instrument or per account.

Every report is one grouped aggregate with conditional sums, so several
reports over the same rows share one scan and one shuffle. An ungrouped or
empty sum is NULL, never zero.

``missing='skip'`` ignores NULL amounts; ``missing='propagate'`` makes a
total NULL as soon as one counted row lacks an amount.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brokerledger.operators.analytics import HOLDING_KEY
from brokerledger.schema import EXPIRY_CODE, LENDING_CODE, OPTION_CODES, STOCK_CODES


def _code() -> Column:
    return F.col("trans_code")


def option_rows() -> Column:
    return _code().isin(*OPTION_CODES)


def stock_rows() -> Column:
    return _code().isin(*STOCK_CODES)


def non_stock_rows() -> Column:
    """Every code but exactly Buy, Sell, OEXP and SLIP."""
    return ~_code().isin(*STOCK_CODES, EXPIRY_CODE, LENDING_CODE)


def cash_bearing_rows() -> Column:
    """Every code but exactly OEXP."""
    return _code() != EXPIRY_CODE


def funding_rows() -> Column:
    """Account-level rows (instrument '') whose description contains 'ACH'."""
    return (F.col("instrument") == "") & F.col("description").contains("ACH")


def conditional_sum(value: str, where: Column, missing: str = "skip", dtype: T.DataType | None = None) -> Column:
    """Sum of ``value`` over rows matching ``where``.

    With ``missing='propagate'`` the sum is NULL when any matching row has a
    NULL value or no row matches.
    """
    v = F.col(value)
    total = F.sum(F.when(where, v))
    if missing == "propagate":
        total = F.when(
            (F.count(F.when(where, F.lit(1))) > 0)
            & (F.count(F.when(where, F.lit(1))) == F.count(F.when(where, v))),
            total,
        )
    elif missing != "skip":
        raise ValueError(f"missing must be 'skip' or 'propagate', not {missing!r}")
    return total.cast(dtype) if dtype is not None else total


def _since(where: Column, since) -> Column:
    if since is None:
        return where
    return where & (F.col("activity_date") >= F.lit(since).cast(T.DateType()))


def option_premium(ledger: DataFrame) -> DataFrame:
    """Net option premium per account and instrument over all time."""
    return ledger.groupBy(*HOLDING_KEY).agg(conditional_sum("amount", option_rows()).alias("net_amount"))


def stock_totals(ledger: DataFrame) -> DataFrame:
    """Net stock cash and gross (unsigned) traded share volume per account and instrument."""
    return ledger.groupBy(*HOLDING_KEY).agg(
        conditional_sum("amount", stock_rows()).alias("net_amount"),
        conditional_sum("quantity", stock_rows()).alias("gross_quantity"),
    )


def non_stock_cash(ledger: DataFrame, missing: str = "skip") -> DataFrame:
    """Cash from everything but stock trades, expiries and lending income."""
    return ledger.groupBy(*HOLDING_KEY).agg(
        conditional_sum("amount", non_stock_rows(), missing).alias("net_amount")
    )


def net_cash(ledger: DataFrame, since=None, missing: str = "skip") -> DataFrame:
    """Net cash flow over every code but option expiries, optionally from ``since`` on.

    Every account and instrument of the ledger appears, NULL when nothing counts.
    """
    return ledger.groupBy(*HOLDING_KEY).agg(
        conditional_sum("amount", _since(cash_bearing_rows(), since), missing).alias("net_amount")
    )


def net_funding(ledger: DataFrame) -> DataFrame:
    """Deposits less withdrawals per account, selected by description, not code."""
    return ledger.groupBy("account_id").agg(conditional_sum("amount", funding_rows()).alias("net_amount"))


def instrument_report(ledger: DataFrame) -> DataFrame:
    """Option premium, stock totals, non-stock cash and net cash side by side."""
    return ledger.groupBy(*HOLDING_KEY).agg(
        conditional_sum("amount", option_rows()).alias("option_premium"),
        conditional_sum("amount", stock_rows()).alias("stock_net_amount"),
        conditional_sum("quantity", stock_rows()).alias("stock_gross_quantity"),
        conditional_sum("amount", non_stock_rows()).alias("non_stock_cash"),
        conditional_sum("amount", cash_bearing_rows()).alias("net_cash"),
    )


def account_cash_summary(ledger: DataFrame) -> DataFrame:
    """Per account: net bank funding, net cash except expiries and the row count."""
    return ledger.groupBy("account_id").agg(
        conditional_sum("amount", funding_rows()).alias("net_funding"),
        conditional_sum("amount", cash_bearing_rows()).alias("net_cash"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def cash_balance_history(ledger: DataFrame) -> DataFrame:
    """Running cash balance per account at each day with cash.

    Every row with an amount counts except option expiries, as in
    :func:`net_cash`. Rows collapse to one per account and day before the
    running sum, so an account's window holds at most one row per day.
    """
    days = (
        ledger.where(cash_bearing_rows() & F.col("amount").isNotNull())
        .groupBy("account_id", "activity_date")
        .agg(F.sum("amount").alias("day_amount"))
    )
    w = Window.partitionBy("account_id").orderBy("activity_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select(
        "account_id",
        "activity_date",
        F.col("day_amount").cast(T.DecimalType(38, 2)).alias("day_amount"),
        F.sum("day_amount").over(w).cast(T.DecimalType(38, 2)).alias("cash_balance"),
    )


def unsettled_cash(ledger: DataFrame) -> DataFrame:
    """Cash per account that is traded but not settled, at each day on which it changes.

    An amount is outstanding from its activity date to the day before its
    settle date. Each row counts at the first and is taken back at the second;
    running sums over these changes need no row for the days between.
    """
    amount, total = F.col("amount"), T.DecimalType(38, 2)
    change = F.struct(F.greatest(amount, F.lit(0)).alias("incoming"), F.least(amount, F.lit(0)).alias("outgoing"))
    back = F.struct((-change["incoming"]).alias("incoming"), (-change["outgoing"]).alias("outgoing"))
    changes = F.array(F.struct(F.col("activity_date").alias("day"), change.alias("by")), F.struct(F.col("settle_date").alias("day"), back.alias("by")))
    days = (
        ledger.where(amount.isNotNull() & (F.col("settle_date") > F.col("activity_date")))
        .select("account_id", F.inline(changes))
        .groupBy("account_id", "day")
        .agg(F.sum("by.incoming").alias("incoming"), F.sum("by.outgoing").alias("outgoing"))
    )
    so_far = Window.partitionBy("account_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select("account_id", "day", *[F.sum(c).over(so_far).cast(total).alias(c) for c in ("incoming", "outgoing")])


def activity_totals(ledger: DataFrame) -> DataFrame:
    """Row counts and cash by every choice of account, year, instrument and code.

    ``level`` names the columns a row is grouped by, joined by commas; the
    others are NULL. Rows are summed up at the finest level first. Every other
    level is made from totals that are already smaller, and each level with
    many groups in an aggregate of its own, so no task holds the groups of all
    sixteen at once.
    """
    account, year, instrument, code = levels = ["account_id", "year", "instrument", "trans_code"]
    sums = [F.sum("n_rows").alias("n_rows"), F.sum("net_amount").cast(T.DecimalType(38, 2)).alias("net_amount")]
    finest = ledger.groupBy(account, F.year("activity_date").alias(year), instrument, code).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("amount").cast(T.DecimalType(38, 2)).alias("net_amount")
    )
    by_account = finest.groupBy(account, year, code).agg(*sums)
    by_instrument = finest.groupBy(year, instrument, code).agg(*sums)
    large = [
        finest,
        finest.groupBy(account, year, instrument).agg(*sums),
        finest.groupBy(account, instrument, code).agg(*sums),
        finest.groupBy(account, instrument).agg(*sums),
        by_account,
        by_instrument,
    ]
    parts = [t.withColumn("level", F.lit(",".join(c for c in levels if c in t.columns))) for t in large]
    for totals, sets in (
        (by_account, [[account, year], [account, code], [account]]),
        (by_instrument, [[year, instrument], [instrument, code], [instrument], [year, code], [year], [code], []]),
    ):
        columns = [c for c in levels if c in totals.columns]
        named = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in columns]).alias("level")
        parts.append(totals.groupingSets(sets, *columns).agg(named, *sums))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).select("level", *levels, "n_rows", "net_amount")


def activity_kinds(ledger: DataFrame) -> DataFrame:
    """Distinct description and code pairs per account and instrument."""
    return ledger.select("account_id", "instrument", "description", "trans_code").distinct()


def row_count(ledger: DataFrame) -> DataFrame:
    """The number of ledger rows, repeats included."""
    return ledger.agg(F.count(F.lit(1)).alias("n_rows"))


def cash_rows(ledger: DataFrame, symbol: str | None = None) -> DataFrame:
    """Ledger rows that carry an amount, optionally of one instrument."""
    rows = ledger.where(F.col("amount").isNotNull())
    if symbol is not None:
        rows = rows.where(F.col("instrument") == symbol)
    return rows


def instrument_history(ledger: DataFrame, symbol: str | None = None) -> DataFrame:
    """Ledger rows ordered by account, instrument and date, optionally of one instrument."""
    rows = ledger if symbol is None else ledger.where(F.col("instrument") == symbol)
    return rows.orderBy("account_id", "instrument", "activity_date")
