-- As net_cash, but NULL when any counted row lacks an amount or none is counted.
SELECT account_id, instrument,
       CASE WHEN COUNT(*) FILTER (WHERE trans_code <> 'OEXP') > 0
             AND COUNT(*) FILTER (WHERE trans_code <> 'OEXP') = COUNT(amount) FILTER (WHERE trans_code <> 'OEXP')
            THEN SUM(amount) FILTER (WHERE trans_code <> 'OEXP') END AS net_amount
FROM ledger_entries
GROUP BY account_id, instrument
