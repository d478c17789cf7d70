"""Cleaning of statement text into typed values.

Every function here returns a Spark Column built from built-in expressions,
so the work stays inside whole-stage code generation. Text that does not
convert becomes NULL; the validation step turns the same tests into
reject reasons.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brokerledger.schema import AMOUNT_TYPE, PRICE_TYPE, QUANTITY_TYPE

# Month/day/four-digit year, one or two digits for month and day. Patterns end
# in \z, not $, which in Java also matches before a final line break.
DATE_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
DATE_FORMAT = "M/d/yyyy"
# Leading unsigned number of a quantity such as '300S'.
LEADING_NUMBER = r"^([0-9]+(\.[0-9]+)?)"
# What an accounting amount must be once '$', ',' and parentheses are gone.
PLAIN_NUMBER = r"^[0-9]+(\.[0-9]+)?\z"
PARENTHESISED = r"^\((.*)\)\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_value(c: str | Column, fmt: str = DATE_FORMAT) -> Column:
    """A statement date as a DateType, NULL unless it is a real M/d/yyyy date."""
    c = _col(c)
    return F.when(c.rlike(DATE_TEXT), F.call_function("try_to_date", c, F.lit(fmt)))


def description_value(c: str | Column) -> Column:
    """The description with only its first line feed replaced by a pipe."""
    return F.regexp_replace(_col(c), r"\A([^\n]*)\n", "$1|")


def quantity_value(c: str | Column, dtype: T.DecimalType = QUANTITY_TYPE) -> Column:
    """The leading unsigned number of a quantity text as an exact decimal.

    ``''``, NULL, text without a leading number and values too large for the
    type give NULL; extra decimals round half away from zero.
    """
    c = _col(c)
    lead = F.regexp_extract(c, LEADING_NUMBER, 1)
    return F.when(lead != "", lead.try_cast(dtype))


def _money_body(c: Column) -> tuple[Column, Column]:
    stripped = F.translate(c, "$,", "")
    negative = stripped.rlike(PARENTHESISED)
    body = F.when(negative, F.regexp_extract(stripped, PARENTHESISED, 1)).otherwise(stripped)
    return body, negative


def money_value(c: str | Column, dtype: T.DecimalType) -> Column:
    """Accounting-format money text as an exact signed decimal.

    Every '$' and ',' is dropped and a value in parentheses is negative; what is
    left must be digits with an optional fraction, else the result is NULL.
    """
    body, negative = _money_body(_col(c))
    value = F.when(body.rlike(PLAIN_NUMBER), body.try_cast(dtype))
    return F.when(negative, -value).otherwise(value)


def price_value(c: str | Column) -> Column:
    return money_value(c, PRICE_TYPE)


def amount_value(c: str | Column) -> Column:
    return money_value(c, AMOUNT_TYPE)


def _replace(df: DataFrame, cols: Iterable[str], fn) -> DataFrame:
    return df.withColumns({c: fn(c) for c in cols})


def clean_dates(df: DataFrame, cols: Iterable[str], fmt: str = DATE_FORMAT) -> DataFrame:
    """Replace each named text column by its date value."""
    return _replace(df, cols, lambda c: date_value(c, fmt))


def clean_descriptions(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Replace the first line break of each named text column by a pipe."""
    return _replace(df, cols, description_value)


def clean_quantities(df: DataFrame, cols: Iterable[str], dtype: T.DecimalType = QUANTITY_TYPE) -> DataFrame:
    """Replace each named quantity text column by its leading number."""
    return _replace(df, cols, lambda c: quantity_value(c, dtype))


def clean_money(df: DataFrame, cols: Iterable[str], dtype: T.DecimalType) -> DataFrame:
    """Replace each named accounting-format column by its signed decimal value."""
    return _replace(df, cols, lambda c: money_value(c, dtype))
