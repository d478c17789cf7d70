-- As non_stock_cash, but NULL when any counted row lacks an amount or none is counted.
SELECT account_id, instrument,
       CASE WHEN COUNT(*) FILTER (WHERE trans_code NOT IN ('Buy', 'Sell', 'OEXP', 'SLIP')) > 0
             AND COUNT(*) FILTER (WHERE trans_code NOT IN ('Buy', 'Sell', 'OEXP', 'SLIP'))
               = COUNT(amount) FILTER (WHERE trans_code NOT IN ('Buy', 'Sell', 'OEXP', 'SLIP'))
            THEN SUM(amount) FILTER (WHERE trans_code NOT IN ('Buy', 'Sell', 'OEXP', 'SLIP')) END AS net_amount
FROM ledger_entries
GROUP BY account_id, instrument
