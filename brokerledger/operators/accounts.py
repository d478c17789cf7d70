"""Reports on whole accounts: what they hold, what they earned, and which statements are missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brokerledger.operators.analytics import HOLDING_KEY, signed_quantity
from brokerledger.operators.lots import realized_gains
from brokerledger.operators.reports import cash_bearing_rows, conditional_sum, option_rows, stock_rows
from brokerledger.schema import KEY, LENDING_CODE

CASH = T.DecimalType(28, 2)


def portfolio_value(ledger: DataFrame) -> DataFrame:
    """Each holding at the latest traded price of its instrument, and its result so far.

    The price is the plain mean of the latest day on which any account traded
    the instrument at a known price. A closed holding is worth 0.
    """
    holdings = (
        ledger.where("instrument <> ''")
        .groupBy(*HOLDING_KEY)
        .agg(
            F.coalesce(F.sum(F.when(stock_rows(), signed_quantity())), F.lit(0)).cast(T.DecimalType(38, 6)).alias("quantity"),
            conditional_sum("amount", cash_bearing_rows()).cast(CASH).alias("net_cash"),
        )
    )
    prices = (
        ledger.where(stock_rows() & F.col("price").isNotNull())
        .groupBy("instrument", "activity_date")
        .agg((F.sum("price").cast("double") / F.count("price")).alias("price"))
        .groupBy("instrument")
        .agg(F.max_by("price", "activity_date").alias("last_price"))
    )
    value = F.when(F.col("quantity") == 0, 0.0).otherwise(F.col("quantity").cast("double") * F.col("last_price"))
    valued = holdings.join(prices, "instrument", "left").withColumn("market_value", value)
    result = F.round(F.col("market_value") + F.coalesce(F.col("net_cash").cast("double"), F.lit(0.0)), 8)
    return valued.select(*HOLDING_KEY, "quantity", "last_price", "market_value", "net_cash", result.alias("total_result"))


def annual_income(ledger: DataFrame) -> DataFrame:
    """Income per account and calendar year by kind, as a tax return asks for it.

    Stock gains count in the year of the sale, whenever the shares were bought.
    """
    code = F.col("trans_code")
    kinds = {"option_premium": option_rows(), "dividends": code == "CDIV", "interest": code == "INT", "lending_income": code == LENDING_CODE}
    income = ledger.groupBy("account_id", F.year("activity_date").alias("year")).agg(
        *[conditional_sum("amount", rows).cast(CASH).alias(kind) for kind, rows in kinds.items()]
    )
    gains = (
        realized_gains(ledger)
        .groupBy("account_id", F.year("sell_date").alias("year"))
        .agg(
            F.round(F.sum("gain"), 8).alias("stock_gain"),
            F.round(F.sum(F.when(F.col("buy_date").isNull(), F.col("proceeds"))), 8).alias("unmatched_proceeds"),
        )
    )
    return income.join(gains, ["account_id", "year"], "left").select("account_id", "year", "stock_gain", "unmatched_proceeds", *kinds)


def statement_gaps(files: DataFrame, unreadable: DataFrame, manual: DataFrame) -> DataFrame:
    """Days that no readable statement of an account covers, between its first and last covered day."""
    covering = files.join(unreadable.select("file_id"), "file_id", "left_anti").where("period_end >= period_start")
    earlier = Window.partitionBy("account_id").orderBy("period_start").rowsBetween(Window.unboundedPreceding, -1)
    gaps = (
        covering.select("account_id", "period_start", "period_end")
        .distinct()
        .withColumn("covered_to", F.max("period_end").over(earlier))
        .where("period_start > date_add(covered_to, 1)")
        .select("account_id", F.date_add("covered_to", 1).alias("gap_start"), F.date_sub("period_start", 1).alias("gap_end"))
    )
    # Entries are counted by day first, so a busy account brings one row a day to the join.
    entered = manual.groupBy(F.col("account_id").alias("entry_account"), F.col("activity_date").alias("day")).count()
    inside = (F.col("entry_account") == F.col("account_id")) & F.col("day").between(F.col("gap_start"), F.col("gap_end"))
    return (
        gaps.join(entered, inside, "left")
        .groupBy("account_id", "gap_start", "gap_end")
        .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n_manual"))
        .select("account_id", "gap_start", "gap_end", (F.datediff("gap_end", "gap_start") + 1).alias("n_days"), "n_manual")
    )


def records_of_entry_days(records: DataFrame, entries: DataFrame) -> DataFrame:
    """The records of accounts and days that have hand-keyed entries: few, where statements show many."""
    return records.join(entries.select("account_id", "activity_date").distinct(), ["account_id", "activity_date"], "left_semi")


def unconfirmed_entries(entries: DataFrame, records: DataFrame, files: DataFrame, unreadable: DataFrame) -> DataFrame:
    """Hand-keyed entries on days with a statement that does not show them.

    ``records`` are the valid typed records of all statements, or those of
    :func:`records_of_entry_days`. They are read twice.
    ``similar_record`` tells whether a statement shows the same trade with
    another price, amount or description, so that it was probably mistyped.
    """
    readable = files.join(unreadable.select("file_id"), "file_id", "left_anti")
    periods = readable.select(F.col("account_id").alias("file_account"), "period_start", "period_end").distinct()
    covered = entries.join(
        periods,
        (F.col("account_id") == F.col("file_account")) & F.col("activity_date").between(F.col("period_start"), F.col("period_end")),
        "left_semi",
    )

    def shown(columns: list[str]) -> tuple[DataFrame, list]:
        known = records.select(*[F.col(c).alias(f"_{c}") for c in columns]).distinct()
        return known, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns]

    unconfirmed = covered.join(*shown(KEY), "left_anti")
    alike, same = shown(["account_id", "activity_date", "instrument", "trans_code", "quantity"])
    return unconfirmed.join(alike.withColumn("_alike", F.lit(True)), same, "left").select(
        "entry_id", "account_id", "activity_date", "instrument", "trans_code", "amount",
        F.coalesce("_alike", F.lit(False)).alias("similar_record"),
    )
