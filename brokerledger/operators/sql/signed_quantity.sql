-- Ledger key columns with the quantity negated for sales of any letter case.
SELECT account_id, activity_date, instrument, description, trans_code, quantity, price, amount,
       CASE WHEN lower(trans_code) = 'sell' THEN -quantity ELSE quantity END AS signed_quantity
FROM ledger_entries
