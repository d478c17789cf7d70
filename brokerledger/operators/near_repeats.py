"""Trades that probably stand in the ledger twice, typed slightly differently."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brokerledger.schema import KEY

#: Amounts may differ by so many cents, and descriptions by so many characters.
CENTS, CHARACTERS = 5, 3

#: What similar trades have in common exactly.
SAME = ["account_id", "activity_date", "instrument", "trans_code", "quantity"]


def probable_duplicates(ledger: DataFrame) -> DataFrame:
    """Every key of the ledger that has similar ones, and how many.

    Similar keys agree in account, day, instrument, code, quantity and the
    digits of the description. Their amounts differ by five cents at most,
    whatever the sign, or are both absent, and their descriptions by three
    characters at most, whatever the case. Prices do not matter, so keys that
    differ in price alone are compared as one. Rows equal in the whole key are
    real repeated fills and count once.

    Keys meet only where the digits and the amount, in steps of the permitted
    difference, agree too, so a day with many fills is not paired with itself.
    """
    cents = F.abs(F.col("amount") * 100).cast("long")
    keys = ledger.select(*KEY).distinct().withColumns(
        {"digits": F.regexp_replace("description", "[^0-9]", ""), "cents": cents, "at": F.coalesce(cents, F.lit(-2 * CENTS))}
    )
    # Most keys have no similar amount next to theirs and are left out here. The order names
    # every column, so that all uses of this step share one shuffle.
    by_amount = Window.partitionBy(*SAME, "digits").orderBy("at", "amount", "description", "price")
    gaps = keys.withColumns({"before": F.col("at") - F.lag("at").over(by_amount), "after": F.lead("at").over(by_amount) - F.col("at")})
    told = gaps.where((F.col("before") <= CENTS) | (F.col("after") <= CENTS)).select(
        *KEY,
        F.struct(*SAME, "digits").alias("block"),
        F.lower("description").alias("text"),
        "cents",
        F.coalesce(F.floor(F.col("cents") / (CENTS + 1)), F.lit(-9)).alias("step"),
    )
    marks = ["block", "text", "cents", "step"]
    texts = told.groupBy(*marks).agg(F.count(F.lit(1)).alias("keys"))
    near = texts.select(*[F.col(c).alias(f"o_{c}") for c in marks if c != "step"], F.col("keys").alias("o_keys"), F.explode(F.array(*[F.col("step") + d for d in (-1, 0, 1)])).alias("step"))
    close = F.coalesce(F.abs(F.col("cents") - F.col("o_cents")) <= CENTS, F.col("cents").isNull() & F.col("o_cents").isNull())
    alike = F.levenshtein("text", "o_text", CHARACTERS) >= 0
    pairs = texts.join(near, (F.col("block") == F.col("o_block")) & (texts["step"] == near["step"])).where(close & alike)
    # A key is found beside itself, which does not count.
    found = pairs.groupBy("block", "text", "cents").agg((F.sum("o_keys") - 1).alias("n_similar")).where("n_similar > 0")
    same = (told["block"] == found["block"]) & (told["text"] == found["text"]) & told["cents"].eqNullSafe(found["cents"])
    return told.join(found, same).select(*[told[c] for c in KEY], "n_similar")
