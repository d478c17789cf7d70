"""Keeping one ledger from run to run.

A lasting ledger lives in a folder of its own: every load appends to it, later
loads and reports read what earlier ones added, and each run leaves its
reports (quarantine, skipped and unreadable records) beside it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerledger.operators import analytics as A
from brokerledger.operators import ledger as L
from brokerledger.plans.load import LoadResult, StatementBatch, load_statements
from brokerledger.plans.store import LedgerTable, is_complete, new_run_dir, write_table
from brokerledger.sources.tables import Tables


def open_ledger(spark: SparkSession, ledger_dir: str, start_from: Iterable[str] = ()) -> LedgerTable:
    """The lasting ledger kept in ``ledger_dir``, on top of the stored tables it started from."""
    return LedgerTable(spark, list(start_from), f"{ledger_dir.rstrip('/')}/ledger_appends")


def add_manual_entries(entries: DataFrame, ledger: LedgerTable, report_dir: str, load_id: str) -> DataFrame:
    """Append the accepted entries to ``ledger`` and write the refused ones under ``report_dir``."""
    status = write_table(L.manual_entry_status(entries, ledger.read(exclude_load=load_id)), f"{report_dir}/status")
    refused = status.where(F.col("status") == L.SKIPPED).select("entry_id", "account_id", "in_ledger")
    write_table(refused, f"{report_dir}/refused")
    ledger.append(L.manual_rows(status), load_id)
    return status


def _qualified(spark: SparkSession, path: str) -> str:
    """The path as Spark names the files it reads."""
    given = spark._jvm.org.apache.hadoop.fs.Path(path)
    return given.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(given).toString()


def _new_load_dir(ledger_dir: str) -> str:
    return f"{ledger_dir.rstrip('/')}/loads/paths-{uuid.uuid4().hex}"


def _load_files(spark: SparkSession, register: DataFrame, found: DataFrame, ledger_dir: str, load_dir: str) -> LoadResult:
    """Load the files of ``found`` that ``register`` names by file_name, with their file_id and account_id."""
    texts = found.join(register, "file_name").select("file_id", F.col("content").cast("string").alias("content"))
    missing = F.lit(None)
    files = register.select(
        "file_id", "account_id", "file_name", missing.cast("date").alias("period_start"), missing.cast("date").alias("period_end"),
        missing.cast("timestamp").alias("received_at"),
    )
    return load_statements(spark, StatementBatch(files=files, texts=texts), open_ledger(spark, ledger_dir), load_dir, load_dir.rsplit("/", 1)[1])


def load_paths(spark: SparkSession, statements: Iterable[tuple[str, int]], ledger_dir: str) -> LoadResult:
    """Load statement files, given as (path, account_id), into the ledger kept in ``ledger_dir``.

    Files are loaded in the order given. Loading a file again adds nothing.
    For more files than a list should hold there is :func:`load_folder`.
    """
    listed = {}
    for path, account_id in statements:
        listed.setdefault(_qualified(spark, path), (len(listed) + 1, account_id))
    if not listed:
        raise ValueError("no statement files given")
    register = spark.createDataFrame([(path, *of) for path, of in listed.items()], "file_name string, file_id long, account_id long")
    # binaryFile names files as Hadoop does, without encoding odd characters.
    found = spark.read.format("binaryFile").load(list(listed)).withColumnRenamed("path", "file_name")
    return _load_files(spark, register, found, ledger_dir, _new_load_dir(ledger_dir))


def load_folder(spark: SparkSession, folder: str, register: DataFrame, ledger_dir: str) -> LoadResult:
    """Load the statement files of ``folder`` that ``register`` lists into the ledger kept in ``ledger_dir``.

    ``register`` has file_name (the path below ``folder``), account_id and
    file_id, which is unique and gives the order of loading. It may list any
    number of files; files that it does not list are left alone. If one that it
    lists does not exist, nothing is loaded. Loading a file again adds nothing.
    """
    top = _qualified(spark, folder).rstrip("/")
    below = F.substring("path", len(top) + 2, 1 << 30).alias("file_name")
    stored = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(top)
    register = register.select("file_name", F.col("file_id").cast("long").alias("file_id"), F.col("account_id").cast("long").alias("account_id"))
    # Several steps read the register; once written, what it comes from is read only once.
    load_dir = _new_load_dir(ledger_dir)
    register = write_table(register, f"{load_dir}/register")
    absent = register.join(stored.select(below), "file_name", "left_anti").select("file_name").take(5)
    if absent:
        raise FileNotFoundError(f"not in {folder}: {', '.join(str(r.file_name) for r in absent)}")
    return _load_files(spark, register, stored.select(below, "content"), ledger_dir, load_dir)


def _utc_year(moment: str) -> Column:
    return F.year(F.to_utc_timestamp(moment, F.current_timezone()))


def year_end_closes(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Positions at the end of each year, as they were known when that year was closed.

    For each year in which statements arrived, oldest first, its files and the
    entries keyed in since the last close are added to one lasting ledger,
    which is then reported on. A year once closed stays as it is: a run that
    starts again with the same ``ledger_dir`` goes on where the last one ended.
    """
    t = Tables(spark, tables_dir)
    folder = (ledger_dir or new_run_dir(spark, "year_end_closes")).rstrip("/")
    ledger = open_ledger(spark, folder, [t.path("ledger_entries")])
    years = sorted(r.year for r in t.files.select(_utc_year("received_at").alias("year")).distinct().collect())
    closes, before = [], 0
    for year in years:
        close = f"{folder}/closes/{year}"
        if not is_complete(spark, close):
            batch = StatementBatch(files=t.files, rows=t.rows, texts=t.texts).only_files(t.files.where(_utc_year("received_at") == year))
            load_statements(spark, batch, ledger, f"{folder}/loads/{year}", f"statements-{year}")
            entered = _utc_year("entered_at")
            add_manual_entries(t.manual.where((entered <= year) & (entered > before)), ledger, f"{folder}/loads/{year}/manual", f"manual-{year}")
            positions = A.positions_as_of(ledger.read(), dt.date(year, 12, 31))
            write_table(positions.select(F.lit(year).alias("close_year"), "account_id", "instrument", "quantity", "net_investment"), close)
        closes.append(spark.read.parquet(close))
        before = year
    if not closes:
        return spark.createDataFrame([], "close_year int, account_id long, instrument string, quantity decimal(38,6), net_investment decimal(38,2)")
    return reduce(DataFrame.unionByName, closes)
