-- One row per account, day, instrument, description and code: summed quantity
-- and amount, unweighted mean price, and the trade type of the code.
SELECT account_id, activity_date, instrument, description, trans_code,
       SUM(quantity) AS quantity,
       CAST(SUM(price) AS DOUBLE) / NULLIF(COUNT(price), 0) AS price,
       SUM(amount) AS amount,
       CASE WHEN trans_code IN ('Buy', 'Sell') THEN 'stocks'
            WHEN trans_code IN ('STO', 'STC', 'BTO', 'BTC') THEN 'options' END AS trade_type
FROM ledger_entries
GROUP BY account_id, activity_date, instrument, description, trans_code
