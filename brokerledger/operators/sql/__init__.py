"""Plain SQL statements of the ledger reports, one file per report.

Each file states, over tables named ledger_entries, manual_entries and
statement_rows, what the report of the same name returns with its default
parameters. They are written in portable SQL so that an independent engine
can check the Spark results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text of the report ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
