-- (stock net value + option net value) / net shares per summary row; NULL when flat.
WITH t AS (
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
SELECT s.account_id, s.instrument, s.stock_net_value, s.stocks_net_quantity, o.options_net_value
FROM s JOIN o ON s.account_id = o.account_id AND s.instrument = o.instrument
)
SELECT account_id, instrument,
       CASE WHEN stocks_net_quantity <> 0
            THEN CAST(stock_net_value + options_net_value AS DOUBLE) / CAST(stocks_net_quantity AS DOUBLE) END
         AS adjusted_avg_price
FROM t
