-- Every ledger row, oldest first per account and instrument.
SELECT * FROM ledger_entries ORDER BY account_id, instrument, activity_date
