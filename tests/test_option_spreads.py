"""Spreads worked out by hand, and pairing against trying every pair; all trades are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

from brokerledger.operators.option_spreads import option_spreads, pair_nearest
from brokerledger.schema import LEDGER_SCHEMA
from test_lots_and_accounts import row


def contract(expiry, kind, strike):
    return f"ACME {expiry}/2024 {kind} ${strike:,.2f}"


def fill(code, quantity, amount, expiry="1/19", kind="Call", strike=50, day=1):
    return row(1, day, code, quantity, amount, description=contract(expiry, kind, strike))


def found(spark, rows):
    got = option_spreads(spark.createDataFrame(rows, LEDGER_SCHEMA)).collect()
    return sorted((s.spread, s.bought, s.written, float(s.contracts), s.net_premium, s.largest_loss) for s in got)


def test_spreads_of_every_kind(spark):
    near, far = "1/19", "2/16"
    for rows, expected in [
        # Written below the bought call: a credit of 300 against 5 dollars on 200 shares.
        ([fill("STO", 2, 500, strike=50), fill("BTO", 2, -200, strike=55)], ("vertical", 55, near, 50, near, 2, 300, 700)),
        ([fill("BTO", 1, -300, strike=1050), fill("STO", 1, 100, strike=1060)], ("vertical", 1050, near, 1060, near, 1, -200, 200)),
        ([fill("BTO", 1, -300, far), fill("STO", 1, 100, near)], ("calendar", 50, far, 50, near, 1, -200, 200)),
        ([fill("BTO", 1, -100, near), fill("STO", 1, 300, far)], ("calendar", 50, near, 50, far, 1, 200, None)),
        ([fill("BTO", 1, -300, far, strike=60), fill("STO", 3, 300, near)], ("diagonal", 60, far, 50, near, 1, -200, 1200)),
        ([fill("BTO", 1, None, near), fill("STO", 1, 300, near, strike=40)], ("vertical", 50, near, 40, near, 1, 300, 700)),
    ]:
        spread, bought, bought_expiry, written, written_expiry, n, premium, loss = expected
        assert found(spark, rows) == [(spread, contract(bought_expiry, "Call", bought), contract(written_expiry, "Call", written), n, premium, loss)]


def test_puts_lose_on_the_other_side(spark):
    put = dict(kind="Put")
    assert found(spark, [fill("STO", 1, 300, strike=50, **put), fill("BTO", 1, -100, strike=45, **put)])[0][4:] == (200, 300)
    assert found(spark, [fill("STO", 1, 300, "2/16", **put), fill("BTO", 1, -100, **put)])[0][4:] == (200, 4800)


def test_what_makes_no_spread(spark):
    rows = [
        fill("STO", 1, 9), fill("BTO", 1, -9, kind="Put"), fill("BTO", 1, -9, day=2), fill("BTC", 1, -9), fill("BTO", 0, -9), fill("BTO", None, -9),
        fill("BTO", 1, -9, expiry="13/45"), row(1, 1, "BTO", 1, -9, description="ACME stock"), row(1, 1, "BTO", 1, -9, description=None),
    ]
    assert found(spark, rows) == []
    assert found(spark, []) == []


def test_each_contract_is_used_once_in_any_order_of_rows(spark):
    r = random.Random(9)
    rows = [
        fill(r.choice(["BTO", "STO"]), r.randint(1, 4), r.randint(-99, 99), r.choice(["1/19", "2/16", "3/15"]), r.choice(["Call", "Put"]), r.randint(10, 16), r.randint(1, 5))
        for _ in range(150)
    ]
    first = found(spark, rows)
    r.shuffle(rows)
    assert first and found(spark, rows) == first
    opened, used = defaultdict(float), defaultdict(float)
    for x in rows:
        opened[x[6], x[5]] += float(x[7])
    for _, bought, written, n, *_ in first:
        used["BTO", bought] += n
        used["STO", written] += n
    assert all(used[leg] <= opened[leg] for leg in used)
    # Whatever can pair does: of each kind and day, one side is used up.
    contracts, sides = defaultdict(lambda: [0, 0]), defaultdict(lambda: [0, 0])
    for x in rows:
        contracts[x[1], x[5]][x[6] == "BTO"] += int(x[7])
    for (day, name), (written, bought) in contracts.items():
        both = min(written, bought)
        sides[day, "Call" in name][0] += written - both
        sides[day, "Call" in name][1] += bought - both
    assert sum(n for _, _, _, n, *_ in first) == sum(map(min, sides.values()))


def test_neighbours_give_the_pairs_of_trying_every_pair():
    r = random.Random(2)
    for _ in range(300):
        places = sorted(r.sample(range(10_000), r.randint(0, 12)))
        legs = [{"at": p, "long": r.random() < 0.5, "left": r.randint(1, 3)} for p in places]
        left = {leg["at"]: leg["left"] for leg in legs}
        expected = []
        for _, a, b in sorted((abs(x["at"] - y["at"]), x["at"], y["at"]) for x in legs if x["long"] for y in legs if not y["long"]):
            if n := min(left[a], left[b]):
                left[a], left[b] = left[a] - n, left[b] - n
                expected.append((a, b, n))
        pairs = [(a["at"], b["at"], n) for a, b, n in pair_nearest(legs, lambda leg: leg["at"])]
        distance = lambda pair: abs(pair[0] - pair[1])
        if len({distance(p) for p in expected}) == len(expected):
            assert sorted(pairs) == sorted(expected)
