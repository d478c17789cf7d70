"""Statement scans: whole CSV statement texts and pre-split statement rows.

A statement file is comma-separated text with LF line ends. A field in double
quotes may hold commas and line breaks, and a doubled quote inside it stands
for one quote; an unquoted field runs to the next comma or line end. The
first line is a header; empty lines are skipped.

Parsing runs in the JVM with Java regular expressions over each file's
content. Each pattern loops per field or per character class, never once per
file, so long files do not deepen the regex engine's recursion. Records are
exploded from arrays with their position, so no shuffle or window is needed
to number them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brokerledger.schema import RECORD_SCHEMA, STATEMENT_FIELDS

# A complete quoted field: opening quote, then text and doubled quotes, then
# the closing quote. Possessive loops make this the one strict reading.
QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
# An unquoted field: starts with anything but a quote, runs to a comma or LF.
UNQUOTED = r'[^,\n"][^,\n]*+'
# One record and its line end.
RECORD = rf"((?:{QUOTED}|{UNQUOTED})?+(?:,(?:{QUOTED}|{UNQUOTED})?+)*+)(?:\n|\z)"
# One field followed by its comma (a comma is appended to every record).
FIELD = rf"((?:{QUOTED}|{UNQUOTED})?+),"
# Tokens of the strict reading, used to find where a file stops being valid.
# Every character belongs to exactly one token. Group 1 captures only the
# problem tokens: a quoted field whose closing quote is not followed by a
# separator or the end, or a quote that opens a field never closed.
TOKEN = rf'{QUOTED}(?=[,\n]|\z)|({QUOTED}|")|,|\n|{UNQUOTED}'

STRAY_QUOTE = "stray quote"
OPEN_QUOTE = "open quote"


def unquote(f: Column) -> Column:
    """The text of a field, without its quotes if it has any."""
    return F.when(
        f.startswith('"'), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    ).otherwise(f)


def first_problem(content: Column) -> Column:
    """The first problem token of a statement text, NULL when it reads cleanly."""
    return F.get(F.array_remove(F.regexp_extract_all(content, F.lit(TOKEN), F.lit(1)), ""), 0)


def reason_of(problem: Column) -> Column:
    """Why a text with first problem token ``problem`` cannot be read, NULL if it can."""
    return F.when(problem == '"', F.lit(OPEN_QUOTE)).when(problem.isNotNull(), F.lit(STRAY_QUOTE))


def unreadable_reason(content: Column) -> Column:
    """NULL for a readable statement text, else why it cannot be read.

    Reading from the start, the first problem decides: a quoted field whose
    closing quote is followed by anything but a comma, a line end or the end
    of content is a 'stray quote'; a quoted field still open at the end of
    content is an 'open quote'.
    """
    return reason_of(first_problem(content))


def parse_records(texts: DataFrame, header: bool = True, content_col: str = "content", keep_unreadable: bool = False) -> DataFrame:
    """Split statement texts into records of nine text fields.

    ``texts`` holds ``file_id`` and the file content. Unreadable files give no
    rows (see :func:`unreadable_files`). Returns ``file_id, record_no``, the
    nine fields ('' for an empty field, NULL for a field the record lacks),
    ``extra_fields`` (fields after the ninth, NULL if none) and ``n_fields``.
    With ``header=True`` the first line is skipped and numbering starts at
    the next record.

    With ``keep_unreadable`` an unreadable file gives one row that holds only
    ``unreadable``, its ``file_id`` and ``reason``, so that one pass over the
    texts finds both records and unreadable files.
    """
    content = F.col(content_col)
    lines = F.array_remove(F.regexp_extract_all(content, F.lit(RECORD), F.lit(1)), "")
    first = 1 if header else 0
    readable = first_problem(content).isNull()
    file_id = F.col("file_id").cast(T.LongType()).alias("file_id")
    if keep_unreadable:
        split = texts.select(file_id, content.alias("_text"), F.posexplode_outer(F.when(readable, lines)).alias("pos", "line"))
        # Only a text without lines is searched again, for the reason.
        # Its row has no file_id outside unreadable, so a join with the register never repeats it.
        no_lines = F.col("pos").isNull()
        reason = F.when(no_lines, unreadable_reason(F.col("_text")))
        exploded = split.select(
            F.when(~no_lines, F.col("file_id")).alias("file_id"),
            F.when(no_lines, F.struct("file_id", reason.alias("reason"))).alias("unreadable"),
            "pos",
            "line",
        ).where((F.col("pos") >= first) | F.col("unreadable.reason").isNotNull())
    else:
        exploded = texts.where(readable).select(file_id, F.posexplode(lines).alias("pos", "line")).where(F.col("pos") >= first)
    exploded = exploded.withColumn("pos", F.col("pos") - first)
    kept = ["unreadable"] if keep_unreadable else []
    raw = F.regexp_extract_all(F.concat(F.col("line"), F.lit(",")), F.lit(FIELD), F.lit(1))
    with_fields = exploded.select(
        "file_id", (F.col("pos") + 1).cast(T.IntegerType()).alias("record_no"), raw.alias("f"), *kept
    )
    n = F.size("f")
    return with_fields.select(
        "file_id",
        "record_no",
        *[unquote(F.get(F.col("f"), i)).alias(name) for i, name in enumerate(STATEMENT_FIELDS)],
        F.when(n > 9, F.transform(F.slice("f", 10, n - 9), unquote)).alias("extra_fields"),
        n.cast(T.IntegerType()).alias("n_fields"),
        *kept,
    )


def unreadable_files(texts: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Statement texts that cannot be parsed, with the reason.

    ``files`` (the statement file register) supplies ``account_id`` and
    ``file_name``; they are NULL for a text with no register row. In place of
    ``content``, ``texts`` may hold the ``reason`` that :func:`parse_records`
    has found for each unreadable text.
    """
    # Exploding a one-element array that is empty for a readable text drops
    # those texts without a filter, which the optimizer would otherwise push
    # below the projection and so scan each text twice.
    bad = texts if "reason" in texts.columns else texts.select(
        "file_id", F.explode(F.array_compact(F.array(first_problem(F.col("content"))))).alias("_problem")
    ).select("file_id", reason_of(F.col("_problem")).alias("reason"))
    if files is None:
        return bad.select(
            "file_id",
            F.lit(None).cast("bigint").alias("account_id"),
            F.lit(None).cast("string").alias("file_name"),
            "reason",
        )
    return bad.join(files.select("file_id", "account_id", "file_name"), "file_id", "left").select(
        "file_id", "account_id", "file_name", "reason"
    )


def rows_as_records(rows: DataFrame) -> DataFrame:
    """Pre-split statement rows in the record layout of :func:`parse_records`.

    A NULL field means the record lacked it, so the field count is the number
    of non-NULL fields among the nine plus the number of extra fields.
    """
    extra = F.col("extra_fields")
    present = sum(F.col(c).isNotNull().cast("int") for c in STATEMENT_FIELDS)
    n = present + F.coalesce(F.array_size(extra), F.lit(0))
    return rows.select(
        F.col("file_id").cast(T.LongType()).alias("file_id"),
        F.col("record_no").cast(T.IntegerType()).alias("record_no"),
        *STATEMENT_FIELDS,
        F.when(F.array_size(extra) > 0, extra).alias("extra_fields"),
        n.cast(T.IntegerType()).alias("n_fields"),
    )


def read_statement_texts(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Read statement CSV files from storage as whole texts.

    Returns ``file_id`` (a stable hash of the file path), ``file_name`` (the
    path), ``modified_at`` (the file's time) and ``content``. Each file is
    read whole by one task (a multi-line CSV file cannot be split), so many
    files are read in parallel.
    """
    if isinstance(paths, str):
        paths = [paths]
    raw = spark.read.format("text").option("wholetext", "true").load(list(paths))
    return raw.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("file_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("content"),
    )


def read_statement_files(
    spark: SparkSession, paths: str | Iterable[str], header: bool = True
) -> DataFrame:
    """Read statement CSV files from storage into the record layout."""
    return parse_records(read_statement_texts(spark, paths), header=header)


def ragged_records(records: DataFrame) -> DataFrame:
    """Distinct records whose field count is not nine; ``short`` when below nine."""
    return (
        records.where(F.col("n_fields") != 9)
        .select("file_id", "record_no", "n_fields", (F.col("n_fields") < 9).alias("short"))
        .dropDuplicates(["file_id", "record_no"])
    )


__all__ = [
    "RECORD_SCHEMA",
    "parse_records",
    "unreadable_files",
    "unreadable_reason",
    "rows_as_records",
    "read_statement_files",
    "read_statement_texts",
    "ragged_records",
]
