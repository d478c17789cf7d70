-- Ledger rows that carry an amount.
SELECT * FROM ledger_entries WHERE amount IS NOT NULL
