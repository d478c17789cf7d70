"""Losses that tax law disallows because the same stock was bought around the sale."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brokerledger.operators.analytics import HOLDING_KEY
from brokerledger.operators.grouped_rows import walk_groups
from brokerledger.operators.lots import stock_lots

#: Shares bought so many days before or after a sale at a loss replace those sold.
WINDOW_DAYS = 30

FIELDS = (
    "account_id long, instrument string, buy_date date, sell_date date, "
    "quantity decimal(28,6), replaced_quantity decimal(28,6), disallowed_loss double"
)


def replace_lost_shares(lots: Iterator[dict], window_days: int = WINDOW_DAYS) -> Iterator[tuple]:
    """Serve the losses of one holding in order of sale, each with the free shares bought first.

    ``lots`` come in order of purchase, then of sale, those still held last. A
    free share qualifies if it was bought within the window on another day
    than the lost ones, and was still held after the sale.
    """
    lots = list(lots)
    free = deque([lot["buy_date"], lot["sell_date"], lot["quantity"]] for lot in lots)
    losses = sorted((lot for lot in lots if (lot["gain"] or 0) < 0), key=lambda lot: (lot["sell_date"], lot["buy_date"]))
    for loss in losses:
        sold, missing = loss["sell_date"], loss["quantity"]
        while free and (sold - free[0][0]).days > window_days:
            free.popleft()  # later sales are out of its reach too
        for share in free:
            bought_on, sold_on, left = share
            if not missing or (bought_on - sold).days > window_days:
                break
            if bought_on != loss["buy_date"] and (sold_on is None or sold_on > sold):
                taken = min(left, missing)
                share[2], missing = left - taken, missing - taken
        replaced = loss["quantity"] - missing
        if replaced:
            disallowed = round(-loss["gain"] * float(replaced) / float(loss["quantity"]), 8)
            yield (loss["account_id"], loss["instrument"], loss["buy_date"], sold, loss["quantity"], replaced, disallowed)


def wash_sales(ledger: DataFrame) -> DataFrame:
    """Every loss with shares that replace those sold: how many, and the part of the loss they disallow.

    Only holdings with a loss are looked at. Trades are lots by then, so a
    holding brings one row for each purchase day and sale day at most.
    """
    lots = stock_lots(ledger).where(F.col("buy_date").isNotNull())
    lossy = F.max(F.coalesce(F.col("gain") < 0, F.lit(False))).over(Window.partitionBy(*HOLDING_KEY))
    lots = lots.withColumn("lossy", lossy).where("lossy").select(*HOLDING_KEY, "buy_date", "sell_date", "quantity", "gain")
    return walk_groups(lots, HOLDING_KEY, ["buy_date", F.col("sell_date").asc_nulls_last()], replace_lost_shares, FIELDS)
