-- Latest position and net stock cash per account and instrument.
SELECT account_id, instrument, MAX(activity_date) AS as_of_date,
       SUM(CASE WHEN lower(trans_code) = 'sell' THEN -quantity ELSE quantity END) AS quantity,
       SUM(amount) AS net_investment
FROM ledger_entries
WHERE trans_code IN ('Buy', 'Sell')
GROUP BY account_id, instrument
