-- Keys held by several rows (NULL equal to NULL) and rows missing a required value.
SELECT 'duplicate_key' AS violation, account_id, activity_date, instrument, description, trans_code,
       quantity, price, amount, COUNT(*) AS n_rows
FROM ledger_entries
GROUP BY account_id, activity_date, instrument, description, trans_code, quantity, price, amount
HAVING COUNT(*) > 1
UNION ALL
SELECT 'missing_value', account_id, activity_date, instrument, description, trans_code,
       quantity, price, amount, 1
FROM ledger_entries
WHERE activity_date IS NULL OR instrument IS NULL OR description IS NULL OR trans_code IS NULL
