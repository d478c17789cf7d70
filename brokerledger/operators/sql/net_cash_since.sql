-- Net cash over every code but exactly OEXP from 2022-08-19 on, per account and instrument.
SELECT account_id, instrument,
       SUM(amount) FILTER (WHERE trans_code <> 'OEXP' AND activity_date >= DATE '2022-08-19') AS net_amount
FROM ledger_entries
GROUP BY account_id, instrument
