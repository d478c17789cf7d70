-- The ledger plus accepted hand-keyed entries, marked Manual.
WITH conflicts AS (
WITH keyed AS (
  SELECT account_id, activity_date, instrument, description, trans_code, quantity, price, amount,
         1 AS stored, CAST(NULL AS TIMESTAMP) AS entered_at, CAST(NULL AS BIGINT) AS entry_id
  FROM ledger_entries
  UNION ALL
  SELECT account_id, activity_date, instrument, description, trans_code, quantity, price, amount,
         0, entered_at, entry_id
  FROM manual_entries
), ranked AS (
  SELECT *,
         MAX(stored) OVER k AS key_stored,
         ROW_NUMBER() OVER (PARTITION BY account_id, activity_date, instrument, description, trans_code,
                                         quantity, price, amount
                            ORDER BY stored DESC, entered_at, entry_id) AS rn
  FROM keyed
  WINDOW k AS (PARTITION BY account_id, activity_date, instrument, description, trans_code,
                            quantity, price, amount)
)
SELECT entry_id, account_id, key_stored = 1 AS in_ledger
FROM ranked
WHERE stored = 0 AND (key_stored = 1 OR rn > 1)
)
SELECT * FROM ledger_entries
UNION ALL
SELECT account_id, activity_date, process_date, settle_date, instrument, description, trans_code,
       quantity, price, amount, 'Manual' AS source
FROM manual_entries
WHERE entry_id NOT IN (SELECT entry_id FROM conflicts)
