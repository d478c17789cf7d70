"""Option assignments and the stock trades they cause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brokerledger.operators.analytics import HOLDING_KEY, contract_name
from brokerledger.operators.lots import QUANTITY, option_round_trips
from brokerledger.schema import ASSIGNMENT_CODE, EXPIRY_CODE, PRICE_TYPE

SHARES_PER_CONTRACT = 100

#: How the description of a contract ends, and of the trade that an assignment causes.
CONTRACT_END = r"(Call|Put) \$([0-9,]+(?:\.[0-9]+)?)$"
ASSIGNED_END = "Option Assigned"

#: What makes a stock trade fit an assignment.
FIT = [*HOLDING_KEY, "activity_date", "trans_code", "quantity", "price"]


def assignments(fills: DataFrame) -> DataFrame:
    """Assigned contracts with the stock trade each calls for: shares at the strike, sold for a call and bought for a put."""
    kind, strike = (F.regexp_extract("description", CONTRACT_END, group) for group in (1, 2))
    return fills.where((F.col("trans_code") == ASSIGNMENT_CODE) & (F.col("quantity") > 0) & (kind != "")).select(
        *HOLDING_KEY,
        F.col("description").alias("contract"),
        "activity_date",
        F.when(kind == "Call", "Sell").otherwise("Buy").alias("trans_code"),
        F.col("quantity").alias("contracts"),
        (F.col("quantity") * SHARES_PER_CONTRACT).cast(QUANTITY).alias("quantity"),
        F.regexp_replace(strike, ",", "").cast(PRICE_TYPE).alias("price"),
    )


def assigned_option_basis(fills: DataFrame, trades: DataFrame) -> DataFrame:
    """Per contract and day of assignment: the stock traded for it, and its price with the option's premium counted in.

    ``trades`` are ledger rows. Assignments and trades that fit each other are
    numbered alike and paired by number, so no trade serves two assignments.
    An assignment without a trade is left out. The premium is that of the
    written contracts closed on the day, in proportion to the part assigned.
    ``effective_price`` is negative for shares bought, as their amount is.
    """
    called = assignments(fills).withColumn("number", F.row_number().over(Window.partitionBy(*FIT).orderBy("contract")))
    caused = trades.where(F.col("trans_code").isin("Buy", "Sell") & F.col("description").endswith(ASSIGNED_END)).select(
        *[F.col(c).cast(QUANTITY).alias(c) if c == "quantity" else c for c in FIT],
        "amount",
        F.row_number().over(Window.partitionBy(*FIT).orderBy("amount", "description")).alias("number"),
    )
    key = [*HOLDING_KEY, "contract", "activity_date"]
    traded = called.join(caused, [*FIT, "number"]).groupBy(*key).agg(
        F.sum("contracts").cast(QUANTITY).alias("contracts"),
        F.sum("quantity").cast(QUANTITY).alias("shares"),
        F.sum("amount").cast(T.DecimalType(28, 2)).alias("trade_amount"),
    )
    closing = F.col("trans_code").isin("BTC", EXPIRY_CODE, ASSIGNMENT_CODE) & (F.col("quantity") > 0)
    closed = fills.where(closing).groupBy(*HOLDING_KEY, contract_name().alias("contract"), "activity_date").agg(F.sum("quantity").alias("closed"))
    received = (
        option_round_trips(fills)
        .where("side = 'short'")
        .groupBy(*HOLDING_KEY, "contract", F.col("close_date").alias("activity_date"))
        .agg(F.sum("open_amount").alias("received"))
    )
    premium = F.col("received") * F.col("contracts").cast("double") / F.col("closed").cast("double")
    with_premium = traded.join(closed, key, "left").join(received, key, "left").withColumn("premium", F.coalesce(premium, F.lit(0.0)))
    price = F.round((F.coalesce(F.col("trade_amount").cast("double"), F.lit(0.0)) + F.col("premium")) / F.col("shares").cast("double"), 8)
    return with_premium.select(*key, "contracts", "shares", "trade_amount", "premium", price.alias("effective_price"))
