"""Captures judged by replaying the list entries one by one."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from brokerledger.llm.url_filters import host, judge_captures

START = datetime(2024, 1, 1)
ENTRY = "host string, category string, action string, effective_at timestamp"
CAPTURE = "page_id long, url string, fetched_at timestamp, host string"


def replay(entries, name, when):
    """The (host, category) pairs that cover ``name`` at ``when``."""
    state = {}
    for h, category, action, at in sorted((e for e in entries if e[3] <= when), key=lambda e: (e[3], e[2] == "remove")):
        state[h, category] = action == "add"
    return {(h, c) for (h, c), on in state.items() if on and (name == h or name.endswith("." + h))}


def test_equals_replaying_the_entries(spark):
    r = random.Random(4)
    hosts = ["a.com", "b.a.com", "c.b.a.com", "ba.com", "d.org"]
    entries = [
        (r.choice(hosts), r.choice(["adult", "malware"]), r.choice(["add", "remove"]), START + timedelta(days=r.randint(0, 60)))
        for _ in range(60)
    ]
    captures = [(i, f"https://{r.choice(hosts)}/p?q=http://x.y", START + timedelta(days=r.randint(0, 70)), "own") for i in range(500)]
    rows = judge_captures(spark.createDataFrame(captures, CAPTURE), spark.createDataFrame(entries, ENTRY)).collect()
    assert len(rows) == len(captures)
    for row in rows:
        expected = replay(entries, row.host, row.fetched_at)
        assert row.blocked == bool(expected)
        assert row.matched_hosts == sorted({h for h, _ in expected})
        assert row.categories == sorted({c for _, c in expected})


def test_hosts(spark):
    urls = {
        "HTTP://User:pw@WWW.Ex.com.:80/a": "www.ex.com", "ftp://1.2.3.4": "1.2.3.4", "no url": None, "": None, None: None,
        "https://ex.com?x=a@b": "ex.com", "https:///path": None, "  https://ex.com": "ex.com",
    }
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r.url: r.host for r in df.select("url", host(df.url).alias("host")).collect()} == urls


def test_odd_rows(spark):
    entries = [
        (None, "adult", "add", START), ("a.com", None, "ADD", START), ("a.com", "x", "add", None), ("a.com", "x", "maybe", START),
        ("a.com", None, "add", START + timedelta(days=1)), ("com", "tie", "add", START), ("com", "tie", "remove", START),
    ]
    captures = [(1, "http://a.com", START, ""), (1, "http://a.com", START, ""), (2, None, START, ""), (3, "http://a.com", None, ""), (None, "http://b.com", START, "")]
    made = spark.createDataFrame(captures, CAPTURE)
    rows = judge_captures(made, spark.createDataFrame(entries, ENTRY)).collect()
    assert sorted((str(r.page_id), r.blocked, tuple(r.matched_hosts)) for r in rows) == [
        ("1", True, ("a.com",)), ("2", False, ()), ("3", False, ()), ("None", False, ())
    ]
    assert not any(r.blocked for r in judge_captures(made, spark.createDataFrame([], ENTRY)).collect())
    assert judge_captures(made.limit(0), spark.createDataFrame(entries, ENTRY)).collect() == []


def test_plan_has_no_python(spark):
    made = spark.createDataFrame([(1, "http://a.com", START, "")], CAPTURE)
    plan = judge_captures(made, spark.createDataFrame([], ENTRY))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "CartesianProduct" not in plan
