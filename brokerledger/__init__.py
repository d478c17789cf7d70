"""Brokerage ledger analytics on Spark.

Loads broker activity statements (multi-line CSV files or their records as
text columns) into a typed, de-duplicated ledger, and computes daily activity,
running share positions, since-date stock and option summaries and cash
reports over it, as DataFrame functions and as Spark SQL views.
"""

__version__ = "0.1.0"
