"""Daily activity, running positions and since-date summaries.

Each function maps a ledger DataFrame to a report DataFrame. Positions are
pre-aggregated to one row per account, instrument and day before the running
window, so a busy ticker's window partition is bounded by the number of
trading days, not by its row count. Filters on transaction codes are written
as ``isin`` on the stored column so they reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brokerledger.schema import CLOSING_CODES, OPENING_CODES, OPTION_CODES, STOCK_CODES

DAILY_KEY = ["account_id", "activity_date", "instrument", "description", "trans_code"]
POSITION_KEY = ["account_id", "instrument", "activity_date"]
HOLDING_KEY = ["account_id", "instrument"]


def trade_type(code: str | Column = "trans_code") -> Column:
    """'stocks' for exactly Buy or Sell, 'options' for STO, STC, BTO, BTC, else NULL."""
    c = F.col(code) if isinstance(code, str) else code
    return F.when(c.isin(*STOCK_CODES), F.lit("stocks")).when(c.isin(*OPTION_CODES), F.lit("options"))


def signed_quantity(code: str | Column = "trans_code", qty: str | Column = "quantity") -> Column:
    """The quantity, negated when the code in lower case is 'sell'."""
    c = F.col(code) if isinstance(code, str) else code
    q = F.col(qty) if isinstance(qty, str) else qty
    return F.when(F.lower(c) == "sell", -q).otherwise(q)


def code_trade_types(ledger: DataFrame) -> DataFrame:
    """One row per distinct transaction code with its trade type."""
    return ledger.select("trans_code").distinct().select("trans_code", trade_type().alias("trade_type"))


def daily_totals(ledger: DataFrame) -> DataFrame:
    """What daily activity is made of: sums and counts, which add up over parts of a ledger."""
    return ledger.groupBy(*DAILY_KEY).agg(
        F.sum("quantity").alias("quantity"),
        F.sum("price").alias("price_total"),
        F.count("price").alias("n_prices"),
        F.sum("amount").alias("amount"),
    )


def daily_from_totals(totals: DataFrame) -> DataFrame:
    """Daily activity from its totals; the mean price is NULL where no row has a price."""
    price = F.col("price_total").cast(T.DoubleType()) / F.nullif(F.col("n_prices"), F.lit(0))
    return totals.select(*DAILY_KEY, "quantity", price.alias("price"), "amount", trade_type().alias("trade_type"))


def daily_activity(ledger: DataFrame) -> DataFrame:
    """One row per account, day, instrument, description and code.

    quantity and amount are sums (NULL when every value is NULL), price is
    the unweighted mean of the prices, and trade_type classifies the code.
    """
    return daily_from_totals(daily_totals(ledger))


def stock_days(ledger: DataFrame) -> DataFrame:
    """Net signed quantity and cash of Buy and Sell rows per account, instrument and day."""
    return (
        ledger.where(F.col("trans_code").isin(*STOCK_CODES))
        .groupBy(*POSITION_KEY)
        .agg(
            F.sum(signed_quantity()).alias("day_quantity"),
            F.sum("amount").alias("day_amount"),
        )
    )


def running_from_days(days: DataFrame) -> DataFrame:
    """Running totals over per-day stock net quantity and cash."""
    w = (
        Window.partitionBy(*HOLDING_KEY)
        .orderBy("activity_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return days.select(
        *POSITION_KEY,
        F.sum("day_quantity").over(w).cast(T.DecimalType(38, 6)).alias("cumulative_total_quantity"),
        F.sum("day_amount").over(w).cast(T.DecimalType(38, 2)).alias("cumulative_total_investment"),
    )


def running_positions(ledger: DataFrame, symbol: str | None = None) -> DataFrame:
    """Running share position and net stock cash at each day with a stock trade.

    Only codes exactly 'Buy' and 'Sell' count; Sell quantities are negated.
    With ``symbol`` only that instrument is computed: the filter is on a
    window partition column, so it is applied before accumulation and every
    earlier trade still counts.
    """
    if symbol is not None:
        ledger = ledger.where(F.col("instrument") == symbol)
    return running_from_days(stock_days(ledger))


def month_end_positions(ledger: DataFrame) -> DataFrame:
    """Share position and net stock cash at the end of each month with a stock trade.

    The holdings a monthly statement shows: one row per account, instrument
    and month (``month_end`` is the month's last day) with a Buy or Sell,
    carrying the running totals after every trade up to that month's end.
    Trades collapse to months first, so a window partition holds at most
    one row per month whatever the trading volume.
    """
    months = (
        ledger.where(F.col("trans_code").isin(*STOCK_CODES))
        .groupBy(*HOLDING_KEY, F.last_day("activity_date").alias("month_end"))
        .agg(
            F.sum(signed_quantity()).alias("month_quantity"),
            F.sum("amount").alias("month_amount"),
        )
    )
    w = Window.partitionBy(*HOLDING_KEY).orderBy("month_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.select(
        *HOLDING_KEY,
        "month_end",
        F.sum("month_quantity").over(w).cast(T.DecimalType(38, 6)).alias("cumulative_total_quantity"),
        F.sum("month_amount").over(w).cast(T.DecimalType(38, 2)).alias("cumulative_total_investment"),
    )


# Prefix that expiry rows put before the contract they close.
EXPIRED_PREFIX = "Option Expiration for "


def contract_name() -> Column:
    """The option contract a row is about: its description without the prefix of expiry rows."""
    d = F.col("description")
    return F.when(d.startswith(EXPIRED_PREFIX), F.substring(d, len(EXPIRED_PREFIX) + 1, 1 << 30)).otherwise(d)


def option_contracts(ledger: DataFrame) -> DataFrame:
    """Per account and option contract: contracts opened and closed, premium, state.

    A contract is named by its description; an expiry row's description is
    the contract after 'Option Expiration for ', so that prefix is removed to match it.
    Opening codes are BTO and STO, closing codes STC, BTC, OEXP and OASGN.
    ``net_premium`` sums the amounts of the four trade codes (NULL when none
    has one); ``is_open`` is true while more contracts were opened than
    closed. One aggregate by account, instrument and contract.
    """
    codes = [*OPENING_CODES, *CLOSING_CODES]
    opening = F.col("trans_code").isin(*OPENING_CODES)
    closing = F.col("trans_code").isin(*CLOSING_CODES)
    out = (
        ledger.where(F.col("trans_code").isin(*codes))
        .groupBy(*HOLDING_KEY, contract_name().alias("contract"))
        .agg(
            F.sum(F.when(opening, F.col("quantity"))).alias("opened"),
            F.sum(F.when(closing, F.col("quantity"))).alias("closed"),
            F.sum(F.when(F.col("trans_code").isin(*OPTION_CODES), F.col("amount"))).alias("net_premium"),
            F.min(F.when(opening, F.col("activity_date"))).alias("first_opened"),
            F.max(F.when(closing, F.col("activity_date"))).alias("last_closed"),
        )
    )
    zero = F.lit(0)
    return out.select(
        *HOLDING_KEY,
        "contract",
        F.coalesce("opened", zero).cast(T.DecimalType(28, 6)).alias("opened"),
        F.coalesce("closed", zero).cast(T.DecimalType(28, 6)).alias("closed"),
        F.col("net_premium").cast(T.DecimalType(28, 2)).alias("net_premium"),
        "first_opened",
        "last_closed",
        (F.coalesce("opened", zero) > F.coalesce("closed", zero)).alias("is_open"),
    )


def position_history(ledger: DataFrame, symbol: str) -> DataFrame:
    """Running positions of one instrument for every account, oldest first."""
    return running_positions(ledger, symbol).orderBy("account_id", "activity_date")


def positions_as_of(ledger: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Position and net stock cash per account and instrument as of a date.

    Equal to the latest running-positions row not after ``as_of``; computed
    as one aggregate, since a running total's last value is the plain total.
    ``as_of=None`` takes every trade (the current position).
    """
    rows = ledger.where(F.col("trans_code").isin(*STOCK_CODES))
    if as_of is not None:
        rows = rows.where(F.col("activity_date") <= F.lit(as_of).cast(T.DateType()))
    return rows.groupBy(*HOLDING_KEY).agg(
        F.max("activity_date").alias("as_of_date"),
        F.sum(signed_quantity()).cast(T.DecimalType(38, 6)).alias("quantity"),
        F.sum("amount").cast(T.DecimalType(38, 2)).alias("net_investment"),
    )


def current_positions(ledger: DataFrame) -> DataFrame:
    """Latest share position and net stock cash per account and instrument."""
    return positions_as_of(ledger, None)


def _ratio(num: Column, den: Column) -> Column:
    n = num.cast(T.DoubleType())
    d = den.cast(T.DoubleType())
    return F.when(d != 0, n / d)


def running_avg_price(ledger: DataFrame) -> DataFrame:
    """Running net stock cash over running share position, NULL for a flat position."""
    rp = running_positions(ledger)
    return rp.select(
        *POSITION_KEY,
        _ratio(F.col("cumulative_total_investment"), F.col("cumulative_total_quantity")).alias(
            "running_avg_price"
        ),
    )


def _since(ledger: DataFrame, since) -> DataFrame:
    if since is None:
        return ledger
    return ledger.where(F.col("activity_date") >= F.lit(since).cast(T.DateType()))


def _side_totals(ledger: DataFrame, since, key: list[str]) -> DataFrame:
    """Stock and option totals per account and instrument in one aggregate.

    Summing ledger rows directly equals summing their daily roll-up, so the
    daily step is skipped. The two row counts tell whether each side exists.
    """
    rows = _since(ledger.where(F.col("trans_code").isin(*STOCK_CODES, *OPTION_CODES)), since)
    is_stock = F.col("trans_code").isin(*STOCK_CODES)
    is_option = F.col("trans_code").isin(*OPTION_CODES)
    return rows.groupBy(*key).agg(
        F.sum(F.when(is_stock, F.col("amount"))).cast(T.DecimalType(38, 2)).alias("stock_net_value"),
        F.sum(F.when(is_stock, signed_quantity())).cast(T.DecimalType(38, 6)).alias("stocks_net_quantity"),
        F.sum(F.when(is_option, F.col("amount"))).cast(T.DecimalType(38, 2)).alias("options_net_value"),
        F.count(F.when(is_stock, F.lit(1))).alias("_n_stock"),
        F.count(F.when(is_option, F.lit(1))).alias("_n_option"),
    )


def stocks_net_since(ledger: DataFrame, since=None) -> DataFrame:
    """Net stock cash and net share change per account and instrument from ``since`` on."""
    rows = _since(ledger.where(F.col("trans_code").isin(*STOCK_CODES)), since)
    return rows.groupBy(*HOLDING_KEY).agg(
        F.sum("amount").cast(T.DecimalType(38, 2)).alias("stock_net_value"),
        F.sum(signed_quantity()).cast(T.DecimalType(38, 6)).alias("stocks_net_quantity"),
    )


def options_net_since(ledger: DataFrame, since=None) -> DataFrame:
    """Net option premium per account and instrument from ``since`` on."""
    rows = _since(ledger.where(F.col("trans_code").isin(*OPTION_CODES)), since)
    return rows.groupBy(*HOLDING_KEY).agg(
        F.sum("amount").cast(T.DecimalType(38, 2)).alias("options_net_value")
    )


def summary_since(ledger: DataFrame, since=None, symbol: str | None = None, how: str = "inner", key: list[str] = HOLDING_KEY) -> DataFrame:
    """Stock net value, net share change and option net value since a date.

    ``how='inner'`` keeps only instruments with both stock and option trades
    in the period; ``how='outer'`` keeps either, leaving the missing side
    NULL. Both sides come from one aggregate, so there is no join.
    """
    if symbol is not None:
        ledger = ledger.where(F.col("instrument") == symbol)
    t = _side_totals(ledger, since, key)
    if how == "inner":
        t = t.where((F.col("_n_stock") > 0) & (F.col("_n_option") > 0))
    elif how in ("outer", "full", "full_outer"):
        pass
    else:
        raise ValueError(f"how must be 'inner' or 'outer', not {how!r}")
    return t.select(*key, "stock_net_value", "stocks_net_quantity", "options_net_value")


def adjusted_avg_price(ledger: DataFrame, since=None) -> DataFrame:
    """(stock net value + option net value) / net shares per summary row."""
    s = summary_since(ledger, since)
    return s.select(
        *HOLDING_KEY,
        _ratio(F.col("stock_net_value") + F.col("options_net_value"), F.col("stocks_net_quantity")).alias(
            "adjusted_avg_price"
        ),
    )


def option_history(ledger: DataFrame) -> DataFrame:
    """Daily option activity per account and instrument, newest first."""
    opts = ledger.where(F.col("trans_code").isin(*OPTION_CODES))
    return daily_activity(opts).orderBy("account_id", "instrument", F.col("activity_date").desc())
