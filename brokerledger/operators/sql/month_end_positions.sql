-- Running signed share quantity and net cash of Buy and Sell rows per account
-- and instrument, at the end of each month with such a row.
WITH months AS (
  SELECT account_id, instrument, last_day(activity_date) AS month_end,
         SUM(CASE WHEN lower(trans_code) = 'sell' THEN -quantity ELSE quantity END) AS month_quantity,
         SUM(amount) AS month_amount
  FROM ledger_entries
  WHERE trans_code IN ('Buy', 'Sell')
  GROUP BY account_id, instrument, last_day(activity_date)
)
SELECT account_id, instrument, month_end,
       SUM(month_quantity) OVER w AS cumulative_total_quantity,
       SUM(month_amount) OVER w AS cumulative_total_investment
FROM months
WINDOW w AS (PARTITION BY account_id, instrument ORDER BY month_end)
