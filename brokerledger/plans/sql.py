"""Named SQL views over the ledger and the summary_since table function.

Views are temporary and unmaterialised: each query re-reads the ledger, so
registering them again after a load shows the appended rows. The table
function is a SQL function (no Python runs per row); Catalyst inlines its
body, so a call is planned like the DataFrame summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerledger.operators.analytics import HOLDING_KEY, daily_activity, running_positions, summary_since
from brokerledger.schema import OPTION_CODES, STOCK_CODES

LEDGER_VIEW = "ledger"
DAILY_VIEW = "daily_activity"
POSITIONS_VIEW = "running_positions"

# Stock and option totals of one instrument since a date, per account. An
# account appears only when it has both a stock trade (exactly Buy or Sell)
# and an option trade (exactly STO, STC, BTO or BTC) in the period.
SUMMARY_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION summary_since(since DATE, symbol STRING)
RETURNS TABLE (
  account_id BIGINT,
  instrument STRING,
  stock_net_value DECIMAL(38,2),
  stocks_net_quantity DECIMAL(38,6),
  options_net_value DECIMAL(38,2)
)
RETURN
  SELECT account_id, instrument, stock_net_value, stocks_net_quantity, options_net_value
  FROM (
    SELECT
      account_id,
      instrument,
      CAST(SUM(CASE WHEN trans_code IN ('Buy', 'Sell') THEN amount END) AS DECIMAL(38,2)) AS stock_net_value,
      CAST(SUM(CASE WHEN trans_code IN ('Buy', 'Sell')
                    THEN CASE WHEN lower(trans_code) = 'sell' THEN -quantity ELSE quantity END END)
           AS DECIMAL(38,6)) AS stocks_net_quantity,
      CAST(SUM(CASE WHEN trans_code IN ('STO', 'STC', 'BTO', 'BTC') THEN amount END) AS DECIMAL(38,2))
        AS options_net_value,
      COUNT(CASE WHEN trans_code IN ('Buy', 'Sell') THEN 1 END) AS n_stock,
      COUNT(CASE WHEN trans_code IN ('STO', 'STC', 'BTO', 'BTC') THEN 1 END) AS n_option
    FROM ledger
    WHERE instrument = summary_since.symbol
      AND activity_date >= summary_since.since
      AND trans_code IN ('Buy', 'Sell', 'STO', 'STC', 'BTO', 'BTC')
    GROUP BY account_id, instrument
  )
  WHERE n_stock > 0 AND n_option > 0
"""


def register_views(spark: SparkSession, ledger: DataFrame) -> None:
    """Register ``ledger``, ``daily_activity`` and ``running_positions`` as temporary views."""
    ledger.createOrReplaceTempView(LEDGER_VIEW)
    daily_activity(ledger).createOrReplaceTempView(DAILY_VIEW)
    running_positions(ledger).createOrReplaceTempView(POSITIONS_VIEW)


def register_summary_function(spark: SparkSession) -> None:
    """Register the SQL table function ``summary_since(date, symbol)`` over the ``ledger`` view."""
    spark.sql(SUMMARY_FUNCTION)


def summary_since_requests(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """The summary that ``summary_since`` gives, for each (since, symbol) of ``requests`` at once.

    Requests meet the ledger on the instrument, so rows of other instruments
    are never compared. Returns ``since`` and the function's columns.
    """
    wanted = requests.select(F.col("since").cast("date").alias("since"), F.col("symbol").alias("instrument")).distinct()
    rows = ledger.where(F.col("trans_code").isin(*STOCK_CODES, *OPTION_CODES)).join(wanted, "instrument")
    return summary_since(rows.where("activity_date >= since"), key=["since", *HOLDING_KEY])
