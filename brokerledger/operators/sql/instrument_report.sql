-- Option premium, stock totals, non-stock cash and net cash per account and instrument.
SELECT account_id, instrument,
       SUM(amount) FILTER (WHERE trans_code IN ('STO', 'STC', 'BTO', 'BTC')) AS option_premium,
       SUM(amount) FILTER (WHERE trans_code IN ('Buy', 'Sell')) AS stock_net_amount,
       SUM(quantity) FILTER (WHERE trans_code IN ('Buy', 'Sell')) AS stock_gross_quantity,
       SUM(amount) FILTER (WHERE trans_code NOT IN ('Buy', 'Sell', 'OEXP', 'SLIP')) AS non_stock_cash,
       SUM(amount) FILTER (WHERE trans_code <> 'OEXP') AS net_cash
FROM ledger_entries
GROUP BY account_id, instrument
