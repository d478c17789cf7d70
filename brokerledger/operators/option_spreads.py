"""Option spreads: contracts bought and written together, so that one limits the risk of the other."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brokerledger.operators.analytics import HOLDING_KEY
from brokerledger.operators.grouped_rows import walk_groups
from brokerledger.operators.lots import QUANTITY
from brokerledger.operators.option_assignments import SHARES_PER_CONTRACT
from brokerledger.schema import PRICE_TYPE

#: Expiry, kind and strike as the description of a contract ends.
CONTRACT_TERMS = r" ([0-9]{1,2}/[0-9]{1,2}/[0-9]{4}) (Call|Put) \$([0-9,]+(?:\.[0-9]+)?)$"

GROUP = [*HOLDING_KEY, "activity_date", "kind"]

FIELDS = (
    "account_id long, instrument string, activity_date date, kind string, spread string, bought string, written string, "
    "contracts decimal(28,6), net_premium double, largest_loss double"
)


def opening_legs(fills: DataFrame) -> DataFrame:
    """Contracts opened per account, day, contract and side, with what was paid or received for them."""
    expiry, kind, strike = (F.regexp_extract("description", CONTRACT_TERMS, group) for group in (1, 2, 3))
    return (
        fills.where(F.col("trans_code").isin("BTO", "STO") & (F.col("quantity") > 0) & (kind != ""))
        .groupBy(*HOLDING_KEY, "activity_date", "description", (F.col("trans_code") == "BTO").alias("long"))
        .agg(F.sum("quantity").cast(QUANTITY).alias("quantity"), F.coalesce(F.sum("amount"), F.lit(0)).cast(T.DecimalType(28, 2)).alias("amount"))
        .select(
            *HOLDING_KEY, "activity_date", kind.alias("kind"), F.col("description").alias("contract"), "long", "quantity", "amount",
            F.try_to_date(expiry, "M/d/yyyy").alias("expiry"),
            F.regexp_replace(strike, ",", "").try_cast(PRICE_TYPE).alias("strike"),
        )
        .where("expiry IS NOT NULL AND strike IS NOT NULL")
    )


def pair_nearest(legs: list[dict], place: Callable[[dict], float]) -> Iterator[tuple[dict, dict, object]]:
    """Pair bought with written legs, nearest places first, ties at the lower place; ``left`` of each leg falls.

    ``legs`` are sorted by ``place``. The nearest pair always stands side by
    side among the legs not used up, so only neighbours are compared.
    """
    legs = [leg for leg in legs if leg["left"]]
    before, after = list(range(-1, len(legs) - 1)), list(range(1, len(legs) + 1))

    def entry(a: int, b: int) -> tuple:
        return place(legs[b]) - place(legs[a]), a, b

    waiting = [entry(a, a + 1) for a in range(len(legs) - 1) if legs[a]["long"] != legs[a + 1]["long"]]
    heapify(waiting)
    while waiting:
        _, a, b = heappop(waiting)
        one, other = legs[a], legs[b]
        taken = min(one["left"], other["left"])
        if not taken:
            continue  # one of them was used up by a nearer leg
        one["left"] -= taken
        other["left"] -= taken
        yield (one, other, taken) if one["long"] else (other, one, taken)
        for used in (a, b):
            if not legs[used]["left"]:
                low, high = before[used], after[used]
                if low >= 0:
                    after[low] = high
                if high < len(legs):
                    before[high] = low
                if low >= 0 and high < len(legs) and legs[low]["long"] != legs[high]["long"]:
                    heappush(waiting, entry(low, high))


def largest_loss(bought: dict, written: dict, contracts: float, premium: float) -> float | None:
    """The most that a spread can lose; None where a written call outlives the bought one, as nothing limits it then."""
    call = bought["kind"] == "Call"
    if written["expiry"] <= bought["expiry"]:
        gap = written["strike"] - bought["strike"] if call else bought["strike"] - written["strike"]
    elif call:
        return None
    else:
        gap = -written["strike"]
    return round(max(0.0, -premium - min(0.0, float(gap)) * SHARES_PER_CONTRACT * contracts), 8)


def spreads_of_day(legs: Iterator[dict]) -> Iterator[tuple]:
    """The spreads among the calls or the puts that an account opened on one instrument in a day."""
    legs = [leg | {"left": leg["quantity"]} for leg in legs]
    found = []
    for spread, line, place in (
        ("vertical", "expiry", lambda leg: leg["strike"]),
        ("calendar", "strike", lambda leg: leg["expiry"].toordinal()),
        ("diagonal", None, lambda leg: leg["expiry"].toordinal()),
    ):
        lines: dict = {}
        for leg in legs:  # in order of expiry and strike, so each line is in order of its places
            lines.setdefault(leg[line] if line else None, []).append(leg)
        found += [(spread, *pair) for together in lines.values() for pair in pair_nearest(together, place)]
    for spread, bought, written, contracts in found:
        if bought["contract"] == written["contract"]:
            continue  # nearest of all, so it is taken out before it can limit another contract
        premium = round(sum(float(leg["amount"]) * float(contracts) / float(leg["quantity"]) for leg in (bought, written)), 8)
        loss = largest_loss(bought, written, float(contracts), premium)
        yield (*[bought[c] for c in GROUP], spread, bought["contract"], written["contract"], contracts, premium, loss)


def option_spreads(fills: DataFrame) -> DataFrame:
    """Contracts bought and written on one instrument and day, paired into spreads.

    Calls pair with calls and puts with puts: first those of one expiry, nearest
    strikes first ('vertical'), then those of one strike, nearest expiries first
    ('calendar'), then the rest by nearest expiry ('diagonal'). A contract serves
    one spread only; what finds no partner is left out, and so is what was both
    bought and written of the same contract. The outcome does not depend on the
    order of rows. ``net_premium`` is positive for money received;
    a fill without an amount adds none.

    Fills are summed by contract before they are sent, so a group has at most
    two rows for each contract listed on its instrument.
    """
    return walk_groups(opening_legs(fills), GROUP, ["expiry", "strike", "long", "contract"], spreads_of_day, FIELDS)
