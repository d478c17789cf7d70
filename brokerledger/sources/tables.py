"""Readers for the stored tables of a ledger installation.

A tables folder holds one Parquet table per name: ``statement_files``,
``statement_rows``, ``statement_texts``, ``ledger_entries``,
``manual_entries`` and ``option_fills``. Every reader passes an explicit schema, so nothing is
inferred and a column missing from a file reads as NULL rather than failing
late in a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from brokerledger.schema import AMOUNT_TYPE, LEDGER_SCHEMA, PRICE_TYPE, QUANTITY_TYPE, STATEMENT_FIELDS

STATEMENT_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("period_start", T.DateType()),
        T.StructField("period_end", T.DateType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

STATEMENT_ROWS_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType()), T.StructField("record_no", T.IntegerType())]
    + [T.StructField(f, T.StringType()) for f in STATEMENT_FIELDS]
    + [T.StructField("extra_fields", T.ArrayType(T.StringType()))]
)

STATEMENT_TEXTS_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType()), T.StructField("content", T.StringType())]
)

MANUAL_ENTRIES_SCHEMA = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("activity_date", T.DateType()),
        T.StructField("process_date", T.DateType()),
        T.StructField("settle_date", T.DateType()),
        T.StructField("instrument", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("trans_code", T.StringType()),
        T.StructField("quantity", QUANTITY_TYPE),
        T.StructField("price", PRICE_TYPE),
        T.StructField("amount", AMOUNT_TYPE),
        T.StructField("entered_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "statement_files": STATEMENT_FILES_SCHEMA,
    "statement_rows": STATEMENT_ROWS_SCHEMA,
    "statement_texts": STATEMENT_TEXTS_SCHEMA,
    "ledger_entries": LEDGER_SCHEMA,
    "manual_entries": MANUAL_ENTRIES_SCHEMA,
    "option_fills": LEDGER_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table of ``tables_dir`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def _is_single_file(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isFile()


def stream_table(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int = 64) -> DataFrame:
    """One stored table of ``tables_dir`` read as a stream of its files.

    A table stored as a folder of part files streams that folder, at most
    ``files_per_batch`` files per micro-batch. A table stored as one file
    streams the tables folder filtered to that file name, since a file
    stream source watches folders.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch)
    if _is_single_file(spark, path):
        return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(tables_dir.rstrip("/"))
    return reader.parquet(path)


class Tables:
    """The tables of one folder, read lazily."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir.rstrip("/")

    def path(self, name: str) -> str:
        return table_path(self.dir, name)

    @property
    def files(self) -> DataFrame:
        return read_table(self.spark, self.dir, "statement_files")

    @property
    def rows(self) -> DataFrame:
        return read_table(self.spark, self.dir, "statement_rows")

    @property
    def texts(self) -> DataFrame:
        return read_table(self.spark, self.dir, "statement_texts")

    @property
    def ledger(self) -> DataFrame:
        return read_table(self.spark, self.dir, "ledger_entries")

    @property
    def manual(self) -> DataFrame:
        return read_table(self.spark, self.dir, "manual_entries")

    @property
    def fills(self) -> DataFrame:
        return read_table(self.spark, self.dir, "option_fills")
