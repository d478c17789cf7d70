-- Distinct description and code pairs per account and instrument.
SELECT DISTINCT account_id, instrument, description, trans_code FROM ledger_entries
