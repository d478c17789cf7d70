-- As net_cash_since, but NULL when any counted row lacks an amount or none is counted.
SELECT account_id, instrument,
       CASE WHEN COUNT(*) FILTER (WHERE trans_code <> 'OEXP' AND activity_date >= DATE '2022-08-19') > 0
             AND COUNT(*) FILTER (WHERE trans_code <> 'OEXP' AND activity_date >= DATE '2022-08-19')
               = COUNT(amount) FILTER (WHERE trans_code <> 'OEXP' AND activity_date >= DATE '2022-08-19')
            THEN SUM(amount) FILTER (WHERE trans_code <> 'OEXP' AND activity_date >= DATE '2022-08-19') END
         AS net_amount
FROM ledger_entries
GROUP BY account_id, instrument
