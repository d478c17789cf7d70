-- Stock and option totals since 2000-01-01 side by side (outer join of the two sides).
WITH s AS (
SELECT account_id, instrument, SUM(amount) AS stock_net_value,
       SUM(CASE WHEN lower(trans_code) = 'sell' THEN -quantity ELSE quantity END) AS stocks_net_quantity
FROM ledger_entries
WHERE trans_code IN ('Buy', 'Sell') AND activity_date >= DATE '2000-01-01'
GROUP BY account_id, instrument
), o AS (
SELECT account_id, instrument, SUM(amount) AS options_net_value
FROM ledger_entries
WHERE trans_code IN ('STO', 'STC', 'BTO', 'BTC') AND activity_date >= DATE '2000-01-01'
GROUP BY account_id, instrument
)
SELECT COALESCE(s.account_id, o.account_id) AS account_id, COALESCE(s.instrument, o.instrument) AS instrument, s.stock_net_value, s.stocks_net_quantity, o.options_net_value
FROM s FULL OUTER JOIN o ON s.account_id = o.account_id AND s.instrument = o.instrument
