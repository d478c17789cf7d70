"""Matching what was opened with what was closed, first in first out.

All openings of a day are one lot, all closings another. Lots are laid end to
end on a line of shares: openings take up the line in order of date, and
closings take the oldest shares still open, so both cut the same line and each
piece between two cuts belongs to one opening and one closing lot. Everything
is running sums over days; no lot is paired with another by a join, and a
holding with any number of trades has one row a day at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brokerledger.operators.analytics import HOLDING_KEY, contract_name
from brokerledger.schema import ASSIGNMENT_CODE, EXPIRY_CODE

QUANTITY = T.DecimalType(28, 6)


def match_lots(days: DataFrame, key: list[str], still_open: bool = False) -> DataFrame:
    """Pieces of lots matched first in first out within each ``key``.

    ``days`` has one row per key and ``activity_date`` with ``opened``,
    ``open_amount``, ``closed`` and ``close_amount``. Returned per piece: the
    key, ``open_date``, ``close_date``, ``quantity`` and both lots' amounts in
    proportion to it. A closing that finds nothing open gives a piece without
    an opening; later openings never cover it. With ``still_open`` what no
    closing has taken yet comes out too, without a close_date.
    """
    by_day = Window.partitionBy(*key).orderBy("activity_date")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    none = F.lit(0).cast(QUANTITY)
    sums = days.withColumn("_opened", F.sum("opened").over(so_far)).withColumn("_closed", F.sum("closed").over(so_far))
    # Closings can never get ahead of openings; what they were ahead at the worst moment so far was lost for good.
    lost = F.least(none, F.min(F.col("_opened") - F.col("_closed")).over(so_far))
    taken = sums.withColumn("_taken", F.col("_closed") + lost)
    matched = taken.withColumn("_matched", F.col("_taken") - F.lag("_taken", 1, 0).over(by_day))

    def lot(quantity: str, amount: str) -> Column:
        return F.struct(F.col("activity_date").alias("date"), F.col(quantity).alias("quantity"), F.col(amount).alias("amount"))

    opening, closing = lot("opened", "open_amount"), lot("closed", "close_amount")
    uncovered = F.col("closed") - F.col("_matched")
    cuts = F.array_compact(
        F.array(
            F.when(F.col("opened") > 0, F.struct(F.col("_opened").alias("at"), opening.alias("opening"), F.lit(None).alias("closing"), F.lit(None).cast(QUANTITY).alias("uncovered"))),
            F.when(F.col("_matched") > 0, F.struct(F.col("_taken").alias("at"), F.lit(None).alias("opening"), closing.alias("closing"), F.lit(None).cast(QUANTITY).alias("uncovered"))),
            F.when(uncovered > 0, F.struct(none.alias("at"), F.lit(None).alias("opening"), closing.alias("closing"), uncovered.cast(QUANTITY).alias("uncovered"))),
        )
    )
    # From the far end of the line, the last lot met of each kind is the one that a piece lies in.
    backwards = Window.partitionBy(*key).orderBy(F.col("at").desc())
    met = backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pieces = matched.select(*key, F.inline(cuts)).select(
        *key,
        F.coalesce("uncovered", F.col("at") - F.lead("at", 1, 0).over(backwards)).cast(QUANTITY).alias("quantity"),
        F.when(F.col("uncovered").isNull(), F.last("opening", ignorenulls=True).over(met)).alias("opening"),
        F.when(F.col("uncovered").isNull(), F.last("closing", ignorenulls=True).over(met)).otherwise(F.col("closing")).alias("closing"),
        F.col("uncovered").isNotNull().alias("alone"),
    )

    def share(side: str) -> Column:
        return F.col(f"{side}.amount").cast("double") * F.col("quantity").cast("double") / F.col(f"{side}.quantity").cast("double")

    closed = F.col("closing").isNotNull() & (F.col("opening").isNotNull() | F.col("alone"))
    found = pieces.where((F.col("quantity") > 0) & (closed | (F.col("closing").isNull() if still_open else F.lit(False))))
    return found.select(
        *key,
        F.col("opening.date").alias("open_date"),
        F.col("closing.date").alias("close_date"),
        "quantity",
        share("opening").alias("open_amount"),
        share("closing").alias("close_amount"),
    )


def _totals(where: Column, quantity: str, amount: str) -> list[Column]:
    """Quantity and amount of the rows of one day that ``where`` selects; nothing counts as 0."""
    zero = F.lit(0)
    return [
        F.coalesce(F.sum(F.when(where, F.col("quantity"))), zero).cast(QUANTITY).alias(quantity),
        F.coalesce(F.sum(F.when(where, F.col("amount"))), zero).cast(T.DecimalType(28, 2)).alias(amount),
    ]


def stock_lots(ledger: DataFrame) -> DataFrame:
    """Shares by the days they were bought and sold, with what was paid and received.

    Shares sold without a purchase on record, transferred in for example, have
    no buy_date, cost and gain; those still held have no sell_date, proceeds
    and gain. ``cost`` is positive for money spent.
    """
    bought, sold = F.col("trans_code") == "Buy", F.col("trans_code") == "Sell"
    days = (
        ledger.where((bought | sold) & (F.col("quantity") > 0))
        .groupBy(*HOLDING_KEY, "activity_date")
        .agg(*_totals(bought, "opened", "open_amount"), *_totals(sold, "closed", "close_amount"))
    )
    return match_lots(days, HOLDING_KEY, still_open=True).select(
        *HOLDING_KEY,
        F.col("open_date").alias("buy_date"),
        F.col("close_date").alias("sell_date"),
        "quantity",
        F.col("close_amount").alias("proceeds"),
        (-F.col("open_amount")).alias("cost"),
        F.round(F.col("close_amount") + F.col("open_amount"), 8).alias("gain"),
    )


def realized_gains(ledger: DataFrame) -> DataFrame:
    """The gain of every stock sale by the purchase days its shares came from."""
    return stock_lots(ledger).where(F.col("sell_date").isNotNull())


def option_round_trips(fills: DataFrame) -> DataFrame:
    """Opening and closing fills of each option contract matched per side, with the premium realised.

    A bought contract ('long') is opened by BTO and closed by STC, a written
    one ('short') opened by STO and closed by BTC. An expiry or an assignment
    closes whatever is open on either side. Closings without an opening are
    left out.
    """
    code = F.col("trans_code")
    ended = code.isin(EXPIRY_CODE, ASSIGNMENT_CODE)
    key = [*HOLDING_KEY, "contract"]
    columns = ["opened", "open_amount", "closed", "close_amount"]
    sides = {"long": (code == "BTO", (code == "STC") | ended), "short": (code == "STO", (code == "BTC") | ended)}
    totals = [
        total.alias(f"{side}_{name}")
        for side, (opens, closes) in sides.items()
        for total, name in zip(_totals(opens, *columns[:2]) + _totals(closes, *columns[2:]), columns)
    ]
    days = (
        fills.where(code.isin("BTO", "STO", "BTC", "STC", EXPIRY_CODE, ASSIGNMENT_CODE) & (F.col("quantity") > 0))
        .groupBy(*HOLDING_KEY, contract_name().alias("contract"), "activity_date")
        .agg(*totals)
    )
    per_side = F.array(*[F.struct(F.lit(side).alias("side"), *[F.col(f"{side}_{c}").alias(c) for c in columns]) for side in sides])
    matched = match_lots(days.select(*key, "activity_date", F.inline(per_side)), [*key, "side"])
    return matched.where(F.col("open_date").isNotNull()).select(
        *key, "side", "open_date", "close_date", "quantity", "open_amount", "close_amount",
        F.round(F.col("open_amount") + F.col("close_amount"), 8).alias("realised_premium"),
    )
