-- Row counts and cash by every choice of account, year, instrument and code.
SELECT concat_ws(',',
         CASE WHEN GROUPING(account_id) = 0 THEN 'account_id' END,
         CASE WHEN GROUPING(year) = 0 THEN 'year' END,
         CASE WHEN GROUPING(instrument) = 0 THEN 'instrument' END,
         CASE WHEN GROUPING(trans_code) = 0 THEN 'trans_code' END) AS level,
       account_id, year, instrument, trans_code,
       COUNT(*) AS n_rows,
       CAST(SUM(amount) AS DECIMAL(38, 2)) AS net_amount
FROM (SELECT *, CAST(EXTRACT(YEAR FROM activity_date) AS INTEGER) AS year FROM ledger_entries)
GROUP BY CUBE (account_id, year, instrument, trans_code)
