-- Running cash balance per account at each day with an amount, over every
-- code but option expiries.
WITH days AS (
  SELECT account_id, activity_date, SUM(amount) AS day_amount
  FROM ledger_entries
  WHERE trans_code <> 'OEXP' AND amount IS NOT NULL
  GROUP BY account_id, activity_date
)
SELECT account_id, activity_date, day_amount,
       SUM(day_amount) OVER (PARTITION BY account_id ORDER BY activity_date) AS cash_balance
FROM days
