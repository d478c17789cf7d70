"""The named jobs: each takes a Spark session and a tables folder.

Every job reads the stored tables of ``tables_dir`` (see
:mod:`brokerledger.sources.tables`) and returns a DataFrame. Jobs that write
(loads, repairs, exports, maintained reports) put their tables in a new run
folder under the session's ``spark.checkpoint.dir`` and return what they
wrote, read back, so the result never recomputes the load.

A ``ledger_dir`` names the folder of a lasting ledger. Loads and streams given
one add to it and go on where the last run ended; reports given the same one
show what was added.

Parameters that a person would choose (a symbol, a start date) are keyword
arguments with the defaults used in the examples of the docs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerledger.functions.clean import clean_dates as _clean_dates
from brokerledger.functions.clean import clean_descriptions as _clean_descriptions
from brokerledger.functions.clean import clean_money as _clean_money
from brokerledger.functions.clean import clean_quantities as _clean_quantities
from brokerledger.operators import accounts, lots
from brokerledger.operators import analytics as A
from brokerledger.operators import incremental as I
from brokerledger.operators import ledger as L
from brokerledger.operators import reports as R
from brokerledger.operators.returns import money_weighted_return as _money_weighted_return
from brokerledger.operators.splits import split_adjusted_positions as _split_adjusted_positions
from brokerledger.operators.wash_sales import wash_sales as _wash_sales
from brokerledger.operators.validate import check_records, normalize, rejected_records
from brokerledger.plans.books import add_manual_entries as _add_manual
from brokerledger.plans.books import open_ledger, year_end_closes
from brokerledger.plans.load import (
    StatementBatch,
    load_statements as _load,
    load_summary,
    skipped_rows,
)
from brokerledger.plans.sql import register_summary_function, register_views, summary_since_requests
from brokerledger.plans.store import LedgerTable, is_complete, new_run_dir, write_table
from brokerledger.schema import DATE_FIELDS, LEDGER_COLUMNS, PRICE_TYPE, AMOUNT_TYPE, STOCK_CODES
from brokerledger.sources.render import read_rendered_statements, write_statement_files
from brokerledger.sources.statements import parse_records, ragged_records, rows_as_records, unreadable_files as _unreadable
from brokerledger.sources.tables import Tables, stream_table
from brokerledger.streaming.ingest import (
    MaintainedTable,
    cash_summary_table,
    daily_activity_table,
    ingest_manual_entries,
    ingest_statements,
    running_position_tables,
)

ALL_TIME = dt.date(2000, 1, 1)
CASH_SINCE = dt.date(2022, 8, 19)
AS_OF = dt.date(2022, 6, 30)
ARRIVALS_SINCE = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

ROW_ID = ["file_id", "record_no"]


# ---------------------------------------------------------------- cleaning


def clean_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three statement dates as DateType, NULL for text that is not M/d/yyyy."""
    rows = Tables(spark, tables_dir).rows.select(*ROW_ID, *DATE_FIELDS)
    return _clean_dates(rows, DATE_FIELDS)


def clean_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statement descriptions with their first line break replaced by a pipe."""
    rows = Tables(spark, tables_dir).rows.select(*ROW_ID, "description")
    return _clean_descriptions(rows, ["description"])


def clean_quantities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statement quantities as unsigned decimal(18,6), keeping a numeric prefix."""
    rows = Tables(spark, tables_dir).rows.select(*ROW_ID, "quantity")
    return _clean_quantities(rows, ["quantity"])


def clean_money(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounting-format price and amount as signed decimal(18,4) and decimal(18,2)."""
    rows = Tables(spark, tables_dir).rows.select(*ROW_ID, "price", "amount")
    return _clean_money(_clean_money(rows, ["price"], PRICE_TYPE), ["amount"], AMOUNT_TYPE)


# ------------------------------------------------------- ledger analytics


def _ledger(spark: SparkSession, tables_dir: str, ledger_dir: str | None, symbol: str | None = None) -> DataFrame:
    """The stored ledger, with what was added to the lasting one in ``ledger_dir`` if that is given.

    With a ``symbol`` only that instrument's rows are read.
    """
    t = Tables(spark, tables_dir)
    ledger = t.ledger if ledger_dir is None else open_ledger(spark, ledger_dir, [t.path("ledger_entries")]).read()
    return ledger if symbol is None else ledger.where(F.col("instrument") == symbol)


def trade_type(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> DataFrame:
    return A.code_trade_types(_ledger(spark, tables_dir, ledger_dir))


def signed_quantity(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> DataFrame:
    ledger = _ledger(spark, tables_dir, ledger_dir)
    return ledger.select(*L.KEY, A.signed_quantity().alias("signed_quantity"))


def daily_activity(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> DataFrame:
    return A.daily_activity(_ledger(spark, tables_dir, ledger_dir))


def activity_kinds(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None, symbol: str | None = None) -> DataFrame:
    return R.activity_kinds(_ledger(spark, tables_dir, ledger_dir, symbol))


def ledger_row_count(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> DataFrame:
    return R.row_count(_ledger(spark, tables_dir, ledger_dir))


def cash_rows(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None, symbol: str | None = None) -> DataFrame:
    return R.cash_rows(_ledger(spark, tables_dir, ledger_dir, symbol))


def running_positions(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> DataFrame:
    return A.running_positions(_ledger(spark, tables_dir, ledger_dir))


def month_end_positions(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Positions and net stock cash at each month end with a stock trade."""
    return A.month_end_positions(_ledger(spark, tables_dir, ledger_dir))


def option_contracts(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Per account and option contract: opened, closed, net premium and whether still open."""
    return A.option_contracts(_ledger(spark, tables_dir, ledger_dir))


def busiest_stock(ledger: DataFrame) -> str | None:
    """The instrument with the most Buy and Sell rows (ties to the smallest name)."""
    top = (
        ledger.where(F.col("trans_code").isin(*STOCK_CODES))
        .groupBy("instrument")
        .count()
        .orderBy(F.desc("count"), "instrument")
        .limit(1)
        .collect()
    )
    return top[0]["instrument"] if top else None


def position_history(spark: SparkSession, tables_dir: str, symbol: str | None = None, ledger_dir: str | None = None) -> DataFrame:
    """Running positions of one instrument, every account, oldest first.

    Without ``symbol`` the instrument with the most stock trades is shown.
    """
    ledger = _ledger(spark, tables_dir, ledger_dir)
    if symbol is None:
        symbol = busiest_stock(ledger) or ""
    return A.position_history(ledger, symbol)


def current_positions(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> DataFrame:
    return A.current_positions(_ledger(spark, tables_dir, ledger_dir))


def positions_as_of(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF, ledger_dir: str | None = None) -> DataFrame:
    return A.positions_as_of(_ledger(spark, tables_dir, ledger_dir), as_of)


def running_avg_price(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> DataFrame:
    return A.running_avg_price(_ledger(spark, tables_dir, ledger_dir))


def instrument_history(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None, symbol: str | None = None) -> DataFrame:
    return R.instrument_history(_ledger(spark, tables_dir, ledger_dir, symbol))


def option_history(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None, symbol: str | None = None) -> DataFrame:
    return A.option_history(_ledger(spark, tables_dir, ledger_dir, symbol))


def stocks_net_since(spark: SparkSession, tables_dir: str, since: dt.date = ALL_TIME, ledger_dir: str | None = None) -> DataFrame:
    return A.stocks_net_since(_ledger(spark, tables_dir, ledger_dir), since)


def options_net_since(spark: SparkSession, tables_dir: str, since: dt.date = ALL_TIME, ledger_dir: str | None = None) -> DataFrame:
    return A.options_net_since(_ledger(spark, tables_dir, ledger_dir), since)


def summary_since(spark: SparkSession, tables_dir: str, since: dt.date = ALL_TIME, ledger_dir: str | None = None) -> DataFrame:
    return A.summary_since(_ledger(spark, tables_dir, ledger_dir), since)


def summary_since_outer(spark: SparkSession, tables_dir: str, since: dt.date = ALL_TIME, ledger_dir: str | None = None) -> DataFrame:
    return A.summary_since(_ledger(spark, tables_dir, ledger_dir), since, how="outer")


def adjusted_avg_price(spark: SparkSession, tables_dir: str, since: dt.date = ALL_TIME, ledger_dir: str | None = None) -> DataFrame:
    return A.adjusted_avg_price(_ledger(spark, tables_dir, ledger_dir), since)


def realized_gains(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """The gain of every stock sale, matched first in first out with its purchases."""
    return lots.realized_gains(_ledger(spark, tables_dir, ledger_dir))


def option_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening and closing option fills matched first in first out, with the premium realised."""
    return lots.option_round_trips(Tables(spark, tables_dir).fills)


def split_adjusted_positions(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Running share positions and average prices that stay right across stock splits."""
    return _split_adjusted_positions(_ledger(spark, tables_dir, ledger_dir))


def wash_sales(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Stock losses disallowed because the stock was bought again around the sale."""
    return _wash_sales(_ledger(spark, tables_dir, ledger_dir))


def money_weighted_return(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """The yearly return of each account on the money paid into it."""
    return _money_weighted_return(_ledger(spark, tables_dir, ledger_dir))


def unsettled_cash(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Cash of each account that is traded but not settled yet, day by day."""
    return R.unsettled_cash(_ledger(spark, tables_dir, ledger_dir))


def activity_totals(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Row counts and cash at every level from single groups to the grand total."""
    return R.activity_totals(_ledger(spark, tables_dir, ledger_dir))


def portfolio_value(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Every holding at its latest traded price, and its result so far."""
    return accounts.portfolio_value(_ledger(spark, tables_dir, ledger_dir))


def annual_income_report(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Income per account and year by kind, for tax returns."""
    return accounts.annual_income(_ledger(spark, tables_dir, ledger_dir))


def statement_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days without a readable statement, with the hand-keyed entries that stand in for them."""
    t = Tables(spark, tables_dir)
    return accounts.statement_gaps(t.files, _unreadable(t.texts), t.manual)


def unconfirmed_manual_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hand-keyed entries that the statements of their days do not show."""
    t = Tables(spark, tables_dir)
    records = accounts.records_of_entry_days(normalize(check_records(_batch(t).records(), t.files)), t.manual)
    typed = write_table(records, f"{new_run_dir(spark, 'unconfirmed_manual_entries')}/records")
    return accounts.unconfirmed_entries(t.manual, typed, t.files, _unreadable(t.texts))


# ----------------------------------------------------------- cash reports


def option_premium(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None, symbol: str | None = None) -> DataFrame:
    return R.option_premium(_ledger(spark, tables_dir, ledger_dir, symbol))


def stock_totals(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None, symbol: str | None = None) -> DataFrame:
    return R.stock_totals(_ledger(spark, tables_dir, ledger_dir, symbol))


def non_stock_cash(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None, symbol: str | None = None) -> DataFrame:
    return R.non_stock_cash(_ledger(spark, tables_dir, ledger_dir, symbol))


def non_stock_cash_strict(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> DataFrame:
    return R.non_stock_cash(_ledger(spark, tables_dir, ledger_dir), missing="propagate")


def net_cash(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None, symbol: str | None = None) -> DataFrame:
    return R.net_cash(_ledger(spark, tables_dir, ledger_dir, symbol))


def net_cash_strict(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> DataFrame:
    return R.net_cash(_ledger(spark, tables_dir, ledger_dir), missing="propagate")


def net_cash_since(spark: SparkSession, tables_dir: str, since: dt.date = CASH_SINCE, ledger_dir: str | None = None) -> DataFrame:
    return R.net_cash(_ledger(spark, tables_dir, ledger_dir), since=since)


def net_cash_since_strict(spark: SparkSession, tables_dir: str, since: dt.date = CASH_SINCE, ledger_dir: str | None = None) -> DataFrame:
    return R.net_cash(_ledger(spark, tables_dir, ledger_dir), since=since, missing="propagate")


def net_funding(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> DataFrame:
    return R.net_funding(_ledger(spark, tables_dir, ledger_dir))


def cash_balance_history(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Running cash balance per account at each day with cash."""
    return R.cash_balance_history(_ledger(spark, tables_dir, ledger_dir))


def instrument_report(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> DataFrame:
    return R.instrument_report(_ledger(spark, tables_dir, ledger_dir))


def account_cash_summary(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> DataFrame:
    return R.account_cash_summary(_ledger(spark, tables_dir, ledger_dir))


# ------------------------------------------------------- statement scans


def statement_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the whole statement texts; unreadable files are reported and give no rows."""
    t = Tables(spark, tables_dir)
    run = new_run_dir(spark, "statement_scan")
    write_table(_unreadable(t.texts, t.files), f"{run}/unreadable")
    return parse_records(t.texts)


def statement_scan_headerless(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_records(Tables(spark, tables_dir).texts, header=False)


def statement_scan_ragged(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ragged_records(rows_as_records(t.rows).unionByName(parse_records(t.texts)))


def unreadable_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return _unreadable(t.texts, t.files)


def _batch(t: Tables) -> StatementBatch:
    return StatementBatch(files=t.files, rows=t.rows, texts=t.texts)


def rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that cannot become ledger rows, written to a quarantine table."""
    t = Tables(spark, tables_dir)
    checked = check_records(_batch(t).records(), t.files)
    run = new_run_dir(spark, "rejected_rows")
    return write_table(rejected_records(checked), f"{run}/quarantine")


def normalize_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return normalize(check_records(rows_as_records(t.rows), t.files))


# ------------------------------------------------------------------ loads


def _ledger_table(spark: SparkSession, t: Tables, folder: str, base: bool = True) -> LedgerTable:
    return open_ledger(spark, folder, [t.path("ledger_entries")] if base else [])


def _run_load(spark: SparkSession, tables_dir: str, job: str, batch_filter=None, ledger_dir: str | None = None):
    t = Tables(spark, tables_dir)
    run = new_run_dir(spark, job)
    batch = _batch(t)
    if batch_filter is not None:
        batch = batch_filter(batch, t)
    load_id = "statements" if ledger_dir is None else run.rsplit("/", 1)[1]
    result = _load(spark, batch, _ledger_table(spark, t, ledger_dir or run), f"{run}/load", load_id)
    return t, run, batch, result


def load_statements(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Load every statement record; the ledger after the load."""
    _, _, _, result = _run_load(spark, tables_dir, "load_statements", ledger_dir=ledger_dir)
    return result.ledger.read()


def idempotent_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows one statement load adds to the ledger."""
    _, _, _, result = _run_load(spark, tables_dir, "idempotent_append")
    return result.added


def skipped_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, _, _, result = _run_load(spark, tables_dir, "skipped_duplicates")
    return result.skipped


def load_summary_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, _, batch, result = _run_load(spark, tables_dir, "load_summary_by_file")
    return load_summary(batch.files, result)


def load_arrivals_since(
    spark: SparkSession, tables_dir: str, since: dt.datetime | None = None, ledger_dir: str | None = None
) -> DataFrame:
    """One run of the scheduled load: files received at or after ``since``.

    Each run records the time range of arrivals it covers, before the load and
    again once it is done. With a lasting ledger and no ``since``, a run starts
    where the last one ended. One that takes over from a run that stopped
    covers the same range under the same load id, so it gives that run's whole
    output.
    """
    t = Tables(spark, tables_dir)
    run = new_run_dir(spark, "load_arrivals_since")
    folder = (ledger_dir or run).rstrip("/")
    marks, runs = f"{folder}/arrivals_loaded", 0
    if is_complete(spark, marks):
        last, runs = spark.read.parquet(marks).agg(F.max("loaded_until"), F.count(F.lit(1))).first()
        since = since or last
    start = F.lit(since or ARRIVALS_SINCE).cast("timestamp")
    load_id = f"arrivals-{runs}-{spark.range(1).select(F.unix_micros(start)).first()[0]}"
    begun = f"{folder}/arrivals_begun/{load_id}"
    if not is_complete(spark, begun):
        arrived = t.files.where(F.col("received_at") >= start)
        period = arrived.agg(start.alias("loaded_from"), F.greatest(start, F.max("received_at")).alias("loaded_until"), F.count(F.lit(1)).alias("n_files"))
        write_table(period, begun)
    period = spark.read.parquet(begun)
    until = F.lit(period.first()["loaded_until"]).cast("timestamp")
    batch = _batch(t).only_files(t.files.where(F.col("received_at").between(start, until)))
    result = _load(spark, batch, _ledger_table(spark, t, folder), f"{run}/load", load_id)
    period.write.mode("append").parquet(marks)
    return result.added


def statement_to_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, run, _, result = _run_load(spark, tables_dir, "statement_to_positions")
    return write_table(A.running_positions(result.ledger.read()), f"{run}/running_positions")


def statement_to_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, run, _, result = _run_load(spark, tables_dir, "statement_to_report")
    return write_table(R.instrument_report(result.ledger.read()), f"{run}/instrument_report")


def incremental_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily activity of the stored ledger, then updated for one statement load."""
    t = Tables(spark, tables_dir)
    run = new_run_dir(spark, "incremental_daily_activity")
    table = daily_activity_table(spark, f"{run}/daily_activity")
    table.start(t.ledger)
    result = _load(spark, _batch(t), _ledger_table(spark, t, run), f"{run}/load", "statements")
    table.apply(0, result.added, result.ledger.read())
    return table.read()


def incremental_running_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running positions of the stored ledger, then restated for one statement load."""
    t = Tables(spark, tables_dir)
    run = new_run_dir(spark, "incremental_running_positions")
    tables = running_position_tables(spark, f"{run}/running_positions")
    for table in tables:
        table.start(t.ledger)
    result = _load(spark, _batch(t), _ledger_table(spark, t, run), f"{run}/load", "statements")
    for table in tables:
        table.apply(0, result.added, result.ledger.read())
    return tables[-1].read()


def restated_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    run = new_run_dir(spark, "restated_positions")
    before = A.running_positions(t.ledger)
    result = _load(spark, _batch(t), _ledger_table(spark, t, run), f"{run}/load", "statements")
    return I.restated_positions(before, result.ledger.read(), result.added)


def rebuild_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every statement record, then every hand-keyed entry, into an empty ledger."""
    t = Tables(spark, tables_dir)
    run = new_run_dir(spark, "rebuild_ledger")
    ledger = _ledger_table(spark, t, run, base=False)
    _load(spark, _batch(t), ledger, f"{run}/load", "statements")
    _add_manual(t.manual, ledger, f"{run}/manual", "manual")
    return ledger.read()


def manual_entry_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hand-keyed entries refused, reported before anything is written."""
    t = Tables(spark, tables_dir)
    status = L.manual_entry_status(t.manual, t.ledger)
    return status.where(F.col("status") == L.SKIPPED).select("entry_id", "account_id", "in_ledger")


def add_manual_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    run = new_run_dir(spark, "add_manual_entries")
    ledger = _ledger_table(spark, t, run)
    _add_manual(t.manual, ledger, f"{run}/manual", "manual")
    return ledger.read()


def ledger_violations(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None, fail: bool = False) -> DataFrame:
    """Rows that break the ledger's constraints; with ``fail`` any such row raises an error."""
    ledger = _ledger(spark, tables_dir, ledger_dir)
    if fail:
        L.check_ledger(ledger)
    return L.violations(ledger)


def ledger_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger with one row per key; removed rows go to a side table."""
    t = Tables(spark, tables_dir)
    run = new_run_dir(spark, "ledger_repair")
    # Both tables are cut from one written result, so the ledger is sorted by key only once.
    judged = write_table(L.repair(t.ledger), f"{run}/judged")
    write_table(judged.where("removed").drop("removed"), f"{run}/removed")
    return write_table(judged.where("NOT removed").drop("removed"), f"{run}/ledger")


def statement_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows written as statement files and loaded back into an empty ledger."""
    t = Tables(spark, tables_dir)
    run = new_run_dir(spark, "statement_roundtrip")
    rendered = t.ledger.where(F.col("process_date").isNotNull() & F.col("settle_date").isNotNull())
    write_statement_files(rendered, f"{run}/statements")
    files, texts = read_rendered_statements(spark, f"{run}/statements")
    # Small files are listed in many tasks; the shuffle keeps the register from having a file of each.
    files = write_table(files.repartition("file_id"), f"{run}/statement_files")
    ledger = LedgerTable(spark, [], f"{run}/ledger_appends")
    result = _load(spark, StatementBatch(files=files, texts=texts), ledger, f"{run}/load", "statements")
    return result.added


# ---------------------------------------------------------------- SQL


def sql_views(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> DataFrame:
    register_views(spark, _ledger(spark, tables_dir, ledger_dir))
    return spark.sql("SELECT * FROM running_positions")


def summary_since_sql(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> DataFrame:
    ledger = _ledger(spark, tables_dir, ledger_dir)
    register_views(spark, ledger)
    register_summary_function(spark)
    requests = ledger.select(F.lit(ALL_TIME).alias("since"), F.col("instrument").alias("symbol")).distinct()
    return summary_since_requests(ledger, requests).drop("since")


# ------------------------------------------------------------- streaming


def _stream_load(spark: SparkSession, tables_dir: str, job: str, ledger_dir: str | None, kind: str = "rows", maintained_fn=None):
    t = Tables(spark, tables_dir)
    run = f"{ledger_dir}/streams/{job}" if ledger_dir else new_run_dir(spark, job)
    ledger = _ledger_table(spark, t, ledger_dir or run)
    maintained = maintained_fn(f"{run}/report") if maintained_fn else []
    source = stream_table(spark, tables_dir, "statement_rows" if kind == "rows" else "statement_texts")
    ingest_statements(spark, source, t.files, ledger, run, kind=kind, maintained=maintained, name=job)
    return ledger, maintained


def stream_statement_ingest(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Statement rows streamed into the ledger; the final ledger."""
    ledger, _ = _stream_load(spark, tables_dir, "stream_statement_ingest", ledger_dir)
    return ledger.read()


def stream_statement_texts_ingest(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Whole statement files streamed into the ledger; the final ledger."""
    ledger, _ = _stream_load(spark, tables_dir, "stream_statement_texts_ingest", ledger_dir, kind="texts")
    return ledger.read()


def _maintained(spark: SparkSession, key, initial, delta, sums=None, latest=None):
    return lambda folder: [MaintainedTable(spark, folder, key, initial, delta, sums, latest)]


def stream_daily_activity(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Daily activity kept current while statement rows stream into the ledger."""
    _, (table,) = _stream_load(
        spark,
        tables_dir,
        "stream_daily_activity",
        ledger_dir,
        maintained_fn=lambda folder: [daily_activity_table(spark, folder)],
    )
    return table.read()


def stream_running_positions(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Running positions kept current while statement rows stream into the ledger."""
    _, (_, positions) = _stream_load(
        spark,
        tables_dir,
        "stream_running_positions",
        ledger_dir,
        maintained_fn=lambda folder: running_position_tables(spark, folder),
    )
    return positions.read()


def stream_current_positions(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Current positions kept current by adding each batch's trades."""
    _, (table,) = _stream_load(
        spark,
        tables_dir,
        "stream_current_positions",
        ledger_dir,
        maintained_fn=_maintained(
            spark,
            A.HOLDING_KEY,
            A.current_positions,
            lambda added, _: A.current_positions(added),
            sums=["quantity", "net_investment"],
            latest=["as_of_date"],
        ),
    )
    return table.read()


def stream_account_cash_summary(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Account cash summaries kept current by adding each batch's cash and rows."""
    _, (table,) = _stream_load(
        spark,
        tables_dir,
        "stream_account_cash_summary",
        ledger_dir,
        maintained_fn=lambda folder: [cash_summary_table(spark, folder)],
    )
    return table.read()


def shared_ledger_reports(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Three stored reports kept right on one ledger that a load, hand-keyed entries and a stream add to.

    Returns the stored daily activity. The others, running positions and
    account cash summaries, stand beside it under ``reports`` in the ledger's
    folder. A run that starts again goes on where the last one stopped.
    """
    t = Tables(spark, tables_dir)
    folder = (ledger_dir or new_run_dir(spark, "shared_ledger_reports")).rstrip("/")
    ledger = _ledger_table(spark, t, folder)
    daily = daily_activity_table(spark, f"{folder}/reports/daily_activity")
    reports = [daily, *running_position_tables(spark, f"{folder}/reports/running_positions"), cash_summary_table(spark, f"{folder}/reports/account_cash_summary")]

    def follow() -> None:
        for report in reports:
            report.follow(ledger)

    follow()
    _load(spark, StatementBatch(files=t.files, texts=t.texts), ledger, f"{folder}/loads/texts", "texts")
    follow()
    _add_manual(t.manual, ledger, f"{folder}/loads/manual", "manual")
    follow()
    ingest_statements(spark, stream_table(spark, tables_dir, "statement_rows"), t.files, ledger, f"{folder}/streams/rows", maintained=reports, name="rows")
    return daily.read()


def stream_manual_entries(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Hand-keyed entries streamed into the ledger; the final ledger."""
    t = Tables(spark, tables_dir)
    run = f"{ledger_dir}/streams/stream_manual_entries" if ledger_dir else new_run_dir(spark, "stream_manual_entries")
    ledger = _ledger_table(spark, t, ledger_dir or run)
    ingest_manual_entries(spark, stream_table(spark, tables_dir, "manual_entries"), ledger, run)
    return ledger.read()


# ------------------------------------------------------------ relational


def export_ledger_relational(spark: SparkSession, tables_dir: str, url: str | None = None, table: str = "LEDGER", ledger_dir: str | None = None) -> DataFrame:
    """Export the ledger to a JDBC table with a unique key, skipping stored keys.

    Without ``url`` an in-memory Derby database private to this process is
    used, which suits tests; give a real database URL in production.
    """
    from brokerledger.sources.jdbc import export_ledger, in_memory_derby_url, read_ledger

    if url is None:
        url = in_memory_derby_url()
    ledger = _ledger(spark, tables_dir, ledger_dir)
    export_ledger(spark, ledger, url, table)
    return read_ledger(spark, url, table)


__all__ = [name for name in dir() if not name.startswith("_") and callable(globals()[name])]
