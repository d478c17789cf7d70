-- Number of ledger rows, repeats included.
SELECT COUNT(*) AS n_rows FROM ledger_entries
