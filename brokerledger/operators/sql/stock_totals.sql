-- Net stock cash and unsigned traded volume per account and instrument.
SELECT account_id, instrument,
       SUM(amount) FILTER (WHERE trans_code IN ('Buy', 'Sell')) AS net_amount,
       SUM(quantity) FILTER (WHERE trans_code IN ('Buy', 'Sell')) AS gross_quantity
FROM ledger_entries
GROUP BY account_id, instrument
