"""Validation and typing of statement records.

A record becomes a ledger row only if it has all nine fields, belongs to a
registered statement file, carries three real dates and numbers that convert
exactly. The first failed check names the reject reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerledger.functions.clean import (
    amount_value,
    date_value,
    description_value,
    price_value,
    quantity_value,
)
from brokerledger.schema import DATE_FIELDS, LEDGER_COLUMNS, SOURCE_REPORT

SHORT_RECORD = "short record"
UNKNOWN_FILE = "unknown file"


#: Fields that may be empty, and how their text is typed.
NUMBERS = {"quantity": quantity_value, "price": price_value, "amount": amount_value}


def _reason() -> F.Column:
    """The first failed check, told from typed values beside the texts of numbers."""
    chain = F.when(F.col("n_fields") < 9, F.lit(SHORT_RECORD)).when(
        F.col("account_id").isNull(), F.lit(UNKNOWN_FILE)
    )
    for c in DATE_FIELDS:
        chain = chain.when(F.col(c).isNull(), F.lit(f"bad {c}"))
    for c in NUMBERS:
        chain = chain.when((F.col(f"_{c}_text") != "") & F.col(c).isNull(), F.lit(f"bad {c}"))
    return chain


def check_records(records: DataFrame, files: DataFrame) -> DataFrame:
    """Attach the file's account and arrival time, a reject reason and typed values.

    ``records`` is in the layout of the statement scans; ``files`` is the
    statement file register. Repeated records stay repeated. The result has
    ``file_id, record_no, account_id, received_at, reject_reason`` and the
    typed ledger columns (``source`` is 'Report'), then ``unreadable`` if the
    records have it.
    """
    kept = [c for c in records.columns if c == "unreadable"]
    # The register grows with the records, so it is merged rather than broadcast.
    # The shuffle by file also spreads the typing below over all tasks, however
    # few files the records were stored in.
    register = files.select("file_id", "account_id", "received_at").hint("merge")
    joined = records.join(register, "file_id", "left")
    # Values are typed once, in a step of their own; the reason reads them.
    typed = joined.select(
        "file_id",
        "record_no",
        "account_id",
        "received_at",
        "n_fields",
        *[date_value(c).alias(c) for c in DATE_FIELDS],
        "instrument",
        description_value("description").alias("description"),
        "trans_code",
        *[value(c).alias(c) for c, value in NUMBERS.items()],
        *[F.col(c).alias(f"_{c}_text") for c in NUMBERS],
        *kept,
    )
    return typed.select(
        "file_id",
        "record_no",
        "account_id",
        "received_at",
        _reason().alias("reject_reason"),
        *[c for c in LEDGER_COLUMNS if c not in ("account_id", "source")],
        F.lit(SOURCE_REPORT).alias("source"),
        *kept,
    )


def rejected_records(checked: DataFrame) -> DataFrame:
    """Records that cannot become ledger rows, with their reason."""
    return checked.where(F.col("reject_reason").isNotNull()).select("file_id", "record_no", "reject_reason")


def typed_records(checked: DataFrame) -> DataFrame:
    """Valid records as typed ledger rows, keeping ``file_id``, ``record_no`` and ``received_at``."""
    return checked.where(F.col("reject_reason").isNull()).drop("reject_reason")


def normalize(checked: DataFrame) -> DataFrame:
    """Valid records typed as ledger rows, with their file and record number."""
    return typed_records(checked).select("file_id", "record_no", *LEDGER_COLUMNS)
