"""Statement loads: validate, type, de-duplicate and append to the ledger.

One load runs in five written steps, each a table in the run's folder:

0. the *staged* records: the batch parsed, typed and checked once, with a
   row for each unreadable statement text;
1. the *journal*: every staged record with its status (added, skipped or
   rejected, with the reason) and whether a stored row holds its key; only
   stored rows of the batch's account days take part in the comparison;
2. the quarantine of rejected records and the list of skipped duplicates,
   both read from the journal;
3. the list of unreadable statement texts, read from the staged table;
4. the new ledger rows, appended to the ledger table under the load's id.

Every report of the load reads the journal, so the batch is classified once.
Classification reads the ledger without this load's own folder, so rerunning
a load under the same id rewrites the same rows: a restart after a failed
run neither loses nor repeats rows. Running a load again under a new id adds
nothing, since every key is then stored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brokerledger.operators.ledger import ADDED, REJECTED, SKIPPED, classify_batch
from brokerledger.operators.validate import check_records
from brokerledger.plans.store import LedgerTable, write_table
from brokerledger.schema import LEDGER_COLUMNS
from brokerledger.sources.statements import parse_records, rows_as_records, unreadable_files

BATCH_ORDER = ["received_at", "file_id", "record_no"]


@dataclass
class StatementBatch:
    """The inputs of one load: the file register and the records as rows, texts or both."""

    files: DataFrame
    rows: DataFrame | None = None
    texts: DataFrame | None = None

    def records(self, keep_unreadable: bool = False) -> DataFrame:
        """The records of rows and texts; ``keep_unreadable`` is that of :func:`parse_records`."""
        parts = []
        if self.rows is not None:
            parts.append(rows_as_records(self.rows))
        if self.texts is not None:
            parts.append(parse_records(self.texts, keep_unreadable=keep_unreadable))
        if not parts:
            raise ValueError("a statement batch needs rows, texts or both")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p, allowMissingColumns=True)
        return out

    def only_files(self, files: DataFrame) -> "StatementBatch":
        """The same batch restricted to the given files (semi-join on file_id)."""
        ids = files.select("file_id")
        return StatementBatch(
            files=self.files.join(ids, "file_id", "left_semi"),
            rows=None if self.rows is None else self.rows.join(ids, "file_id", "left_semi"),
            texts=None if self.texts is None else self.texts.join(ids, "file_id", "left_semi"),
        )


def staged_records(batch: StatementBatch) -> DataFrame:
    """Every record of the batch, typed, with its reject reason and batch order.

    A batch with texts also gives a row for each unreadable one; only these
    rows hold ``unreadable``.
    """
    return check_records(batch.records(keep_unreadable=True), batch.files)


def journal(staged: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every staged record with reject reason, status and ``in_ledger``.

    Valid records always have account_id and activity_date, so only stored
    rows within the batch's date range and of its account and day pairs take
    part in the comparison. Runs one small aggregate for the date range,
    unless nothing is stored yet.
    """
    checked = staged.withColumn("_valid", F.col("reject_reason").isNull())
    # The batch's date range (two values) cuts the stored side at the scan,
    # where Parquet statistics and date partitions skip what cannot match.
    lo, hi = (None, None) if ledger.isEmpty() else checked.where("_valid").agg(F.min("activity_date"), F.max("activity_date")).first()
    if lo is None:
        ledger = ledger.where(F.lit(False))
    else:
        ledger = ledger.where(F.col("activity_date").between(F.lit(lo), F.lit(hi)))
    return classify_batch(checked, ledger, BATCH_ORDER, valid="_valid", prune_on=["account_id", "activity_date"])


def added_rows(journal_df: DataFrame) -> DataFrame:
    return journal_df.where(F.col("status") == ADDED).select(*LEDGER_COLUMNS)


def skipped_rows(journal_df: DataFrame) -> DataFrame:
    return journal_df.where(F.col("status") == SKIPPED).select("file_id", "record_no", "account_id", "in_ledger")


def quarantine_rows(journal_df: DataFrame) -> DataFrame:
    return journal_df.where(F.col("status") == REJECTED).select("file_id", "record_no", "reject_reason")


@dataclass
class LoadResult:
    journal: DataFrame
    quarantine: DataFrame
    skipped: DataFrame
    unreadable: DataFrame
    added: DataFrame
    ledger: LedgerTable


def load_statements(
    spark: SparkSession, batch: StatementBatch, ledger: LedgerTable, run_dir: str, load_id: str
) -> LoadResult:
    """Run one statement load into ``ledger`` and write its reports under ``run_dir``."""
    stored = ledger.read(exclude_load=load_id)
    # Parse and type the batch once; the journal reads the staged table more than once.
    staged = write_table(staged_records(batch), f"{run_dir}/staged")
    records = staged if batch.texts is None else staged.where("unreadable.reason IS NULL").drop("unreadable")
    j = write_table(journal(records, stored), f"{run_dir}/journal")
    quarantine = write_table(quarantine_rows(j), f"{run_dir}/quarantine")
    skipped = write_table(skipped_rows(j), f"{run_dir}/skipped")
    if batch.texts is not None:
        found = staged.where("unreadable.reason IS NOT NULL").select("unreadable.*")
        unreadable = write_table(unreadable_files(found, batch.files), f"{run_dir}/unreadable")
    else:
        unreadable = spark.createDataFrame([], "file_id bigint, account_id bigint, file_name string, reason string")
    ledger.append(added_rows(j), load_id)
    added = spark.read.parquet(f"{ledger.appends_dir}/load_id={load_id}").select(*LEDGER_COLUMNS)
    return LoadResult(j, quarantine, skipped, unreadable, added, ledger)


def load_summary(files: DataFrame, result: LoadResult) -> DataFrame:
    """Per registered file: records read, added, skipped and rejected, and readability.

    All of it comes from what the load has written; no statement is parsed again.
    """
    counts = result.journal.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(F.col("status") == ADDED, 1)).alias("n_added"),
        F.count(F.when(F.col("status") == SKIPPED, 1)).alias("n_skipped"),
        F.count(F.when(F.col("status") == REJECTED, 1)).alias("n_rejected"),
    )
    bad = result.unreadable.select("file_id", F.lit(False).alias("_readable")).distinct()
    out = files.select("file_id", "account_id").join(counts, "file_id", "left").join(bad, "file_id", "left")
    zero = F.lit(0).cast(T.LongType())
    return out.select(
        "file_id",
        "account_id",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("n_records", "n_added", "n_skipped", "n_rejected")],
        F.coalesce(F.col("_readable"), F.lit(True)).alias("readable"),
    )
