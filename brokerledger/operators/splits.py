"""Share positions that stay right across stock splits.

A split changes what is held, so a running sum over all trades no longer
tells the position. The trades of a holding are cut into the stretches
between its splits. Within a stretch a running sum is right; the shares that
a stretch starts with follow from the stretches before it, of which a holding
has one per split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brokerledger.operators.analytics import HOLDING_KEY, POSITION_KEY, stock_days
from brokerledger.schema import SPLIT_CODE

#: In 'Split N:M' every M shares held become N.
RATIO = r"Split 0*([1-9]\d*):0*([1-9]\d*)"


def split_ratio() -> Column:
    """New shares for each old one as the description tells it, NULL where it does not."""
    new, old = (F.nullif(F.regexp_extract("description", RATIO, group), F.lit("")).cast("double") for group in (1, 2))
    return new / old


def _after_split(held: Column, ratios: Column, quantities: Column) -> Column:
    """The shares held after a split; NULL where its rows do not tell.

    Without a ratio, several rows tell the split if exactly one of them shows
    the shares held, which were removed: the others were added.
    """
    removed = F.filter(quantities, lambda q: F.round(F.abs(held), 8) == q)
    added = F.aggregate(quantities, F.lit(0.0), lambda total, q: total + F.coalesce(q, F.lit(0.0))) - F.abs(held)
    swapped = (F.size(quantities) > 1) & (F.size(removed) == 1)
    by_ratio = F.aggregate(ratios, held, lambda shares, ratio: shares * ratio)
    return F.when(F.size(ratios) > 0, by_ratio).when(swapped, F.when(held < 0, -added).otherwise(added))


def split_adjusted_positions(ledger: DataFrame) -> DataFrame:
    """Shares held, net investment and average price at each day with a stock trade.

    Splits act before the trades of their day. Equal ratios on one day are one
    split told several times; different ones all act. Where the rows of a
    split tell neither a ratio nor the shares swapped, the position is carried
    on unchanged and ``unread_split`` is true from then on.
    """
    splits = (
        ledger.where(F.col("trans_code") == SPLIT_CODE)
        .groupBy(*POSITION_KEY)
        .agg(
            F.array_sort(F.collect_set(split_ratio())).alias("ratios"),
            # An absent quantity is a row all the same.
            F.collect_list(F.struct(F.col("quantity").cast("double").alias("of"))).alias("rows"),
        )
    )
    events = stock_days(ledger).unionByName(splits, allowMissingColumns=True).withColumn("split", F.col("rows").isNotNull())
    in_turn = [F.col("activity_date"), F.col("split").desc()]  # splits act before the trades of their day
    holding = Window.partitionBy(*HOLDING_KEY)
    so_far = holding.orderBy(*in_turn).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = events.select(
        "*",
        F.sum(F.col("split").cast("int")).over(so_far).alias("stretch"),
        F.coalesce(F.sum("day_amount").over(so_far), F.lit(0)).cast(T.DecimalType(38, 2)).alias("invested"),
        F.max("split").over(holding).alias("ever_split"),
    )
    within = Window.partitionBy(*HOLDING_KEY, "stretch").orderBy(*in_turn).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = placed.withColumn("gained", F.coalesce(F.sum("day_quantity").over(within).cast("double"), F.lit(0.0)))

    stretches = placed.where("ever_split").groupBy(*HOLDING_KEY, "stretch").agg(
        F.coalesce(F.sum("day_quantity").cast("double"), F.lit(0.0)).alias("gained"),
        F.first("ratios", ignorenulls=True).alias("ratios"),
        F.transform(F.first("rows", ignorenulls=True), lambda r: r["of"]).alias("quantities"),
    )
    in_order = F.array_sort(F.collect_list(F.struct("stretch", "gained", "ratios", "quantities")))
    begun = "array<struct<stretch:bigint,held:double,unread:boolean,gained:double>>"

    def begin(done: Column, at: Column) -> Column:
        """Add a stretch with the shares it starts with."""
        last = F.try_element_at(done, F.lit(-1))
        held = F.coalesce(last["held"] + last["gained"], F.lit(0.0))
        after = _after_split(held, at["ratios"], at["quantities"])
        unread = F.coalesce(last["unread"], F.lit(False)) | ((at["stretch"] > 0) & after.isNull())
        new = F.struct(at["stretch"].alias("stretch"), F.coalesce(after, held).alias("held"), unread.alias("unread"), at["gained"].alias("gained"))
        return F.concat(done, F.array(new)).cast(begun)

    # The first stretch, which is all of a holding without a split, starts with nothing.
    starts = (
        stretches.groupBy(*HOLDING_KEY)
        .agg(in_order.alias("stretches"))
        .select(*HOLDING_KEY, F.inline(F.aggregate("stretches", F.array().cast(begun), begin)))
        .drop("gained")
    )
    held = F.round(F.coalesce("held", F.lit(0.0)) + F.col("gained"), 8)
    return (
        placed.where(~F.col("split"))
        .join(starts, [*HOLDING_KEY, "stretch"], "left")
        .withColumn("quantity", held)
        .select(
            *POSITION_KEY,
            "quantity",
            F.col("invested").alias("net_investment"),
            F.when(F.col("quantity") != 0, F.col("invested").cast("double") / F.col("quantity")).alias("avg_price"),
            F.coalesce("unread", F.lit(False)).alias("unread_split"),
        )
    )
