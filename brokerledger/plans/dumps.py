"""Taking over ledgers that were kept in a database table, from text dumps of it.

A dump is comma-separated text with a header line and the ledger's columns but
for the account, which is given beside it. An empty field is NULL, an empty
text is written as two quotes, and numbers that are absent read NaN.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerledger.operators.ledger import ADDED, classify_batch
from brokerledger.plans.store import LedgerTable, write_table
from brokerledger.schema import DATE_FIELDS, LEDGER_COLUMNS, LEDGER_SCHEMA, TEXT_FIELDS
from brokerledger.sources.statements import FIELD, RECORD, unquote, unreadable_reason

DUMP_COLUMNS = [c for c in LEDGER_COLUMNS if c != "account_id"]
NUMBERS = ["quantity", "price", "amount"]
REQUIRED = ["activity_date", *TEXT_FIELDS]


def dump_records(dumps: DataFrame) -> DataFrame:
    """The typed rows of all dumps (``account_id``, ``content``), with ``reject_reason`` where one can't be typed.

    A dump with a stray or open quote is one rejected record without a number.
    """
    content = F.col("content")
    read = dumps.select("account_id", unreadable_reason(content).alias("unreadable"), "content")
    lines = F.slice(F.array_remove(F.regexp_extract_all(content, F.lit(RECORD), F.lit(1)), ""), 2, 1 << 30)
    records = read.select(
        F.col("account_id").cast("long").alias("account_id"),
        "unreadable",
        F.posexplode(F.when(F.col("unreadable").isNull(), lines).otherwise(F.array(F.lit("")))).alias("at", "line"),
    )
    fields = records.select(
        "account_id",
        "unreadable",
        F.when(F.col("unreadable").isNull(), F.col("at") + 1).alias("record_no"),
        F.regexp_extract_all(F.concat("line", F.lit(",")), F.lit(FIELD), F.lit(1)).alias("f"),
    )

    def text(c: str) -> Column:
        raw = F.get("f", DUMP_COLUMNS.index(c))
        return F.when(raw != "", unquote(raw))

    def typed(c: str) -> Column:
        if c in DATE_FIELDS:
            return F.when(text(c).rlike(r"^\d{4}-\d\d-\d\d$"), text(c).try_cast("date"))
        return F.nullif(text(c), F.lit("NaN")).try_cast(LEDGER_SCHEMA[c].dataType) if c in NUMBERS else text(c)

    unread = [F.when(text(c).isNotNull() & typed(c).isNull() & (text(c) != "NaN"), F.lit(c)) for c in (*DATE_FIELDS, *NUMBERS)]
    missing = [F.when(text(c).isNull(), F.lit(c)) for c in REQUIRED]
    reason = F.coalesce(
        "unreadable",
        F.when(F.size("f") != len(DUMP_COLUMNS), F.lit("wrong number of fields")),
        F.concat(F.lit("unreadable "), F.coalesce(*unread)),
        F.concat(F.lit("missing "), F.coalesce(*missing)),
    )
    return fields.select("account_id", *[typed(c).alias(c) for c in DUMP_COLUMNS], "record_no", reason.alias("reject_reason"))


def import_dumps(dumps: DataFrame, ledger: LedgerTable, run_dir: str, load_id: str) -> DataFrame:
    """Add the dumps' rows to ``ledger``, each key once, and return the rows added.

    Of rows with one key that with the earliest dates stays. Rows that cannot
    be typed are written to ``quarantine`` under ``run_dir``. Importing the
    same dumps again adds nothing.
    """
    records = write_table(dump_records(dumps), f"{run_dir}/records")
    write_table(records.where("reject_reason IS NOT NULL").select("account_id", "record_no", "reject_reason"), f"{run_dir}/quarantine")
    valid = records.where("reject_reason IS NULL").select(*LEDGER_COLUMNS)
    order = ["process_date", "settle_date", "source"]
    judged = classify_batch(valid, ledger.read(exclude_load=load_id), order, prune_on=["account_id", "activity_date"])
    ledger.append(judged.where(F.col("status") == ADDED), load_id)
    return ledger.read_loads({load_id})
