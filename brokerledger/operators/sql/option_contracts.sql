-- Per account and option contract (the description, without the
-- 'Option Expiration for ' prefix of expiry rows): contracts opened (BTO, STO) and closed (STC, BTC,
-- OEXP, OASGN), net premium of the four trade codes, dates, and open state.
WITH c AS (
  SELECT account_id, instrument,
         CASE WHEN starts_with(description, 'Option Expiration for ') THEN substr(description, 23) ELSE description END AS contract,
         trans_code, quantity, amount, activity_date
  FROM ledger_entries
  WHERE trans_code IN ('BTO', 'STO', 'STC', 'BTC', 'OEXP', 'OASGN')
), g AS (
  SELECT account_id, instrument, contract,
         COALESCE(SUM(CASE WHEN trans_code IN ('BTO', 'STO') THEN quantity END), 0) AS opened,
         COALESCE(SUM(CASE WHEN trans_code IN ('STC', 'BTC', 'OEXP', 'OASGN') THEN quantity END), 0) AS closed,
         SUM(CASE WHEN trans_code IN ('STO', 'STC', 'BTO', 'BTC') THEN amount END) AS net_premium,
         MIN(CASE WHEN trans_code IN ('BTO', 'STO') THEN activity_date END) AS first_opened,
         MAX(CASE WHEN trans_code IN ('STC', 'BTC', 'OEXP', 'OASGN') THEN activity_date END) AS last_closed
  FROM c
  GROUP BY account_id, instrument, contract
)
SELECT account_id, instrument, contract, opened, closed, net_premium, first_opened, last_closed,
       opened > closed AS is_open
FROM g
