"""Typing statement text: dates, descriptions, quantities and accounting money."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from brokerledger.functions.clean import amount_value, date_value, description_value, price_value, quantity_value


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr("v").alias("out")).first().out


def test_dates(spark):
    assert _one(spark, date_value, "3/7/2021") == dt.date(2021, 3, 7)
    assert _one(spark, date_value, "03/07/2021") == dt.date(2021, 3, 7)
    for bad in ["2/30/2021", "3/7/21", "", None, "13/1/2021", "junk"]:
        assert _one(spark, date_value, bad) is None, bad


def test_descriptions(spark):
    assert _one(spark, description_value, "x\ny\nz") == "x|y\nz"
    assert _one(spark, description_value, "no break") == "no break"
    assert _one(spark, description_value, "") == ""


def test_quantities(spark):
    assert _one(spark, quantity_value, "40S") == Decimal("40")
    assert _one(spark, quantity_value, "0.250001") == Decimal("0.250001")
    assert _one(spark, quantity_value, "") is None
    assert _one(spark, quantity_value, "abc") is None
    assert _one(spark, quantity_value, "1" * 20) is None


def test_money(spark):
    assert _one(spark, amount_value, "($1,234,567.80)") == Decimal("-1234567.80")
    assert _one(spark, amount_value, "$0.10") == Decimal("0.10")
    assert _one(spark, amount_value, "") is None
    assert _one(spark, amount_value, "n/a") is None
    assert _one(spark, amount_value, "$" + "9" * 17) is None
    assert _one(spark, price_value, "$1,234.5678") == Decimal("1234.5678")


def test_a_trailing_line_break_is_not_a_number_or_date(spark):
    assert _one(spark, amount_value, "5.00\n") is None
    assert _one(spark, amount_value, "($5.00)\n") is None
    assert _one(spark, date_value, "3/7/2021\n") is None
