-- Per account: net bank funding, net cash except expiries, and the row count.
SELECT account_id,
       SUM(amount) FILTER (WHERE instrument = '' AND strpos(description, 'ACH') > 0) AS net_funding,
       SUM(amount) FILTER (WHERE trans_code <> 'OEXP') AS net_cash,
       COUNT(*) AS n_rows
FROM ledger_entries
GROUP BY account_id
