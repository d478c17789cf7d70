"""Comparison helpers for the tests."""

from __future__ import annotations

from decimal import Decimal

import duckdb

TABLES = ["statement_files", "statement_rows", "statement_texts", "ledger_entries", "manual_entries"]


def norm(v):
    if isinstance(v, (float, Decimal)):
        return round(float(v), 6)
    return v


def as_rows(tuples) -> list[tuple]:
    return sorted((tuple(norm(x) for x in t) for t in tuples), key=repr)


def spark_rows(df) -> list[tuple]:
    return as_rows(tuple(r) for r in df.collect())


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return as_rows(con.execute(sql).fetchall())
