-- Cash traded but not yet settled, at each day on which it changes.
WITH counted AS (
  SELECT account_id, activity_date, settle_date, amount
  FROM ledger_entries
  WHERE amount IS NOT NULL AND settle_date > activity_date
), days AS (
  SELECT account_id, activity_date AS day FROM counted
  UNION
  SELECT account_id, settle_date FROM counted
), changes AS (
  SELECT account_id, activity_date AS day, amount, 1 AS direction FROM counted
  UNION ALL
  SELECT account_id, settle_date, amount, -1 FROM counted
), totals AS (
  SELECT account_id, day,
         SUM(CASE WHEN amount > 0 THEN direction * amount ELSE 0 END) AS incoming,
         SUM(CASE WHEN amount < 0 THEN direction * amount ELSE 0 END) AS outgoing
  FROM changes
  GROUP BY account_id, day
)
SELECT account_id, day,
       CAST(SUM(incoming) OVER so_far AS DECIMAL(38, 2)) AS incoming,
       CAST(SUM(outgoing) OVER so_far AS DECIMAL(38, 2)) AS outgoing
FROM totals JOIN days USING (account_id, day)
WINDOW so_far AS (PARTITION BY account_id ORDER BY day)
