"""Keyed ledger operations: de-duplicating loads, manual entries, key checks.

The natural key is ``KEY`` with NULL equal to NULL. Grouping and window
partitioning in Spark already treat NULLs as equal, so every keyed step here
is one hash shuffle on the key columns, with no join-key rewriting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brokerledger.schema import KEY, LEDGER_COLUMNS, SOURCE_MANUAL

ADDED = "added"
SKIPPED = "skipped"
REJECTED = "rejected"


def classify_batch(
    typed: DataFrame,
    ledger: DataFrame,
    order: list[str],
    valid: str | None = None,
    prune_on: list[str] | None = None,
) -> DataFrame:
    """Decide for each record of a batch whether it is added, skipped or rejected.

    ``typed`` holds typed ledger columns plus the ``order`` columns that give
    batch order (for statements: received_at, file_id, record_no). A valid
    record is added when no stored ledger row and no earlier valid record
    holds its key. When ``valid`` names a boolean column, records where it is
    false are rejected and take no part in the key comparison.

    The stored keys and the valid records are unioned and partitioned once by
    the key; stored rows sort first in each key, so one window pass gives
    every record's status. Rejected records, whose failed fields are NULL and
    would all meet under one key, pass by the window. Returns the batch
    columns plus ``status`` and ``in_ledger`` (true when a stored row holds
    the key, NULL for rejected records).

    ``prune_on`` names key columns with few values per batch (account_id
    and activity_date). Stored rows are then first semi-joined, NULL equal
    to NULL, to the batch's values of those columns, so a load
    shuffles only the stored keys it can meet, not the whole ledger; Spark
    broadcasts the batch's values when their size allows. ``typed`` is read
    twice in that case, so pass a stored table, not a costly plan.
    """
    batch_cols = [c for c in typed.columns if c != valid]
    is_valid = F.lit(True) if valid is None else F.coalesce(F.col(valid), F.lit(False))
    stored = ledger.select(*KEY)
    if prune_on:
        # Only stored rows that share these key columns with a record can
        # match one; the semi-join keeps the shuffle below to those rows.
        values = typed.select(*[F.col(c).alias(f"_p_{c}") for c in prune_on]).distinct()
        cond = [stored[c].eqNullSafe(values[f"_p_{c}"]) for c in prune_on]
        stored = stored.join(values, cond, "left_semi")
    stored = stored.select(
        *KEY,
        F.lit(True).alias("_stored"),
        *[F.lit(None).cast(typed.schema[c].dataType).alias(c) for c in batch_cols if c not in KEY],
    )
    tagged = typed.where(is_valid).select(
        *KEY, F.lit(False).alias("_stored"), *[c for c in batch_cols if c not in KEY]
    )
    both = stored.unionByName(tagged)
    by_key = Window.partitionBy(*KEY)
    # The remaining ledger columns break ties, so a retried task picks the same row.
    ties = [c for c in LEDGER_COLUMNS if c not in KEY and c not in order and c in batch_cols]
    ordered = by_key.orderBy(F.col("_stored").desc(), *[F.col(c).asc_nulls_last() for c in [*order, *ties]])
    # Stored rows sort first, so the first row of a key tells whether the
    # ledger holds it; both values come from one sorted window.
    marked = both.select(
        "*",
        F.first("_stored").over(ordered).alias("_in_ledger"),
        F.row_number().over(ordered).alias("_rank"),
    ).where(~F.col("_stored"))
    status = F.when(~F.col("_in_ledger") & (F.col("_rank") == 1), F.lit(ADDED)).otherwise(F.lit(SKIPPED))
    judged = marked.select(*batch_cols, status.alias("status"), F.col("_in_ledger").alias("in_ledger"))
    if valid is None:
        return judged
    rejected = typed.where(~is_valid).select(
        *batch_cols, F.lit(REJECTED).alias("status"), F.lit(None).cast("boolean").alias("in_ledger")
    )
    return judged.unionByName(rejected)


def first_per_key(typed: DataFrame, order: list[str], keep: list[str]) -> DataFrame:
    """One row per key: the ``keep`` columns of the first record in ``order``.

    A hash aggregate with map-side partial aggregation, cheaper than a window
    when only the winners are wanted.
    """
    fields = list(dict.fromkeys([*order, *keep]))
    first = F.min(F.struct(*[F.col(c) for c in fields])).alias("_first")
    return typed.groupBy(*KEY).agg(first).select(*KEY, *[F.col(f"_first.{c}").alias(c) for c in keep])


def manual_entry_status(entries: DataFrame, ledger: DataFrame) -> DataFrame:
    """Status of hand-keyed entries, taken in order of entered_at, then entry_id.

    An entry is refused when a stored row holds its key (``in_ledger`` true)
    or an earlier accepted entry does (``in_ledger`` false). Returns the entry
    columns plus ``status`` ('added' or 'skipped') and ``in_ledger``.
    """
    return classify_batch(entries, ledger, ["entered_at", "entry_id"], prune_on=["account_id", "activity_date"])


def manual_rows(entries_status: DataFrame) -> DataFrame:
    """Accepted entries as ledger rows, exactly as given, marked 'Manual'."""
    return entries_status.where(F.col("status") == ADDED).select(
        *[c for c in LEDGER_COLUMNS if c != "source"], F.lit(SOURCE_MANUAL).alias("source")
    )


def add_manual(ledger: DataFrame, entries: DataFrame) -> DataFrame:
    """The ledger with accepted manual entries appended."""
    return ledger.select(*LEDGER_COLUMNS).unionByName(manual_rows(manual_entry_status(entries, ledger)))


def violations(ledger: DataFrame) -> DataFrame:
    """Constraint violations: keys held by several rows and missing required values.

    An empty result means the ledger is valid.
    """
    dup = (
        ledger.groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
        .select(F.lit("duplicate_key").alias("violation"), *KEY, "n_rows")
    )
    required = ["activity_date", "instrument", "description", "trans_code"]
    missing = ledger.where(F.greatest(*[F.col(c).isNull() for c in required])).select(
        F.lit("missing_value").alias("violation"), *KEY, F.lit(1).cast("bigint").alias("n_rows")
    )
    return dup.unionByName(missing)


def check_ledger(ledger: DataFrame) -> None:
    """Raise ValueError when the ledger breaks its constraints."""
    bad = violations(ledger).limit(1).count()
    if bad:
        raise ValueError("ledger breaks its constraints; see violations()")


def repair(ledger: DataFrame) -> DataFrame:
    """The ledger rows with ``removed``, false for the one row of each key to keep.

    The kept row is the one with the smallest non-key values, so a rerun keeps
    the same row.
    """
    rest = [c for c in LEDGER_COLUMNS if c not in KEY]
    w = Window.partitionBy(*KEY).orderBy(*[F.col(c).asc_nulls_first() for c in rest])
    return ledger.select(*LEDGER_COLUMNS, (F.row_number().over(w) > 1).alias("removed"))
