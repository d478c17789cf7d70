-- Running net stock cash over running share position; NULL for a flat position.
WITH rp AS (
WITH days AS (
  SELECT account_id, instrument, activity_date,
         SUM(CASE WHEN lower(trans_code) = 'sell' THEN -quantity ELSE quantity END) AS day_quantity,
         SUM(amount) AS day_amount
  FROM ledger_entries
  WHERE trans_code IN ('Buy', 'Sell')
  GROUP BY account_id, instrument, activity_date
)
SELECT account_id, instrument, activity_date,
       SUM(day_quantity) OVER w AS cumulative_total_quantity,
       SUM(day_amount) OVER w AS cumulative_total_investment
FROM days
WINDOW w AS (PARTITION BY account_id, instrument ORDER BY activity_date)
)
SELECT account_id, instrument, activity_date,
       CASE WHEN cumulative_total_quantity <> 0
            THEN CAST(cumulative_total_investment AS DOUBLE) / CAST(cumulative_total_quantity AS DOUBLE) END
         AS running_avg_price
FROM rp
