-- Net option premium per account and instrument since 2000-01-01.
SELECT account_id, instrument, SUM(amount) AS options_net_value
FROM ledger_entries
WHERE trans_code IN ('STO', 'STC', 'BTO', 'BTC') AND activity_date >= DATE '2000-01-01'
GROUP BY account_id, instrument
