-- Net stock cash and signed share change per account and instrument since 2000-01-01.
SELECT account_id, instrument, SUM(amount) AS stock_net_value,
       SUM(CASE WHEN lower(trans_code) = 'sell' THEN -quantity ELSE quantity END) AS stocks_net_quantity
FROM ledger_entries
WHERE trans_code IN ('Buy', 'Sell') AND activity_date >= DATE '2000-01-01'
GROUP BY account_id, instrument
