"""Writing ledger rows back out as statement files.

The rendering is the inverse of loading: dates as ``M/d/yyyy``, the first
'|' of a description back to a line break, quantities as plain numbers,
price and amount in accounting format (``$1,234.50``, ``($1,234.50)``),
every field quoted and NULL as an empty field. Spark's CSV writer does the
quoting, so each task writes its own files and no file passes through one
place; files are grouped in one folder per account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerledger.schema import STATEMENT_HEADER

DATE_OUT = "M/d/yyyy"


def accounting(c: Column, scale: int) -> Column:
    """A decimal as accounting text: '$1,234.50', or '($1,234.50)' when negative."""
    body = F.concat(F.lit("$"), F.format_number(F.abs(c), scale))
    return F.when(c < 0, F.concat(F.lit("("), body, F.lit(")"))).otherwise(body)


def statement_fields(ledger: DataFrame) -> DataFrame:
    """Ledger rows as the nine statement text fields plus account_id."""
    return ledger.select(
        "account_id",
        F.date_format("activity_date", DATE_OUT).alias(STATEMENT_HEADER[0]),
        F.date_format("process_date", DATE_OUT).alias(STATEMENT_HEADER[1]),
        F.date_format("settle_date", DATE_OUT).alias(STATEMENT_HEADER[2]),
        F.col("instrument").alias(STATEMENT_HEADER[3]),
        F.regexp_replace("description", r"\A([^|]*)\|", "$1\n").alias(STATEMENT_HEADER[4]),
        F.col("trans_code").alias(STATEMENT_HEADER[5]),
        F.col("quantity").cast("string").alias(STATEMENT_HEADER[6]),
        accounting(F.col("price"), 4).alias(STATEMENT_HEADER[7]),
        accounting(F.col("amount"), 2).alias(STATEMENT_HEADER[8]),
    )


def write_statement_files(ledger: DataFrame, path: str, max_records_per_file: int = 100_000) -> None:
    """Write ledger rows as quoted statement CSV files, one folder per account.

    Rows are range-partitioned on (account_id, activity_date): small accounts
    land whole in one task and so in one file, while an account with a large
    share of the rows is split by date over several tasks and files, so no
    task writes a hot account alone.
    """
    (
        statement_fields(ledger.repartitionByRange("account_id", "activity_date"))
        .write.mode("overwrite")
        .partitionBy("account_id")
        .option("header", True)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("lineSep", "\n")
        .option("emptyValue", "")
        # Blanks and line breaks at either end of a field are data, not padding.
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("maxRecordsPerFile", max_records_per_file)
        .csv(path)
    )


def read_rendered_statements(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The file register and whole texts of the statement files under ``path``.

    file_id is a hash of the file path, the account comes from the account
    folder and received_at from the file's time.
    """
    # One listing serves both. Where the content is not asked for, no file is read.
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_modification_time").alias("modified_at"), "content"
    )
    files = found.select(
        F.xxhash64("file_name").alias("file_id"),
        F.regexp_extract("file_name", r"account_id=(-?[0-9]+)", 1).cast("bigint").alias("account_id"),
        "file_name",
        F.lit(None).cast("date").alias("period_start"),
        F.lit(None).cast("date").alias("period_end"),
        F.col("modified_at").alias("received_at"),
    )
    return files, found.select(F.xxhash64("file_name").alias("file_id"), F.col("content").cast("string").alias("content"))
