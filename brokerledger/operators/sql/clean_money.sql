-- Accounting-format price and amount as signed decimals: '$' and ',' dropped,
-- parentheses negative, anything else NULL.
WITH stripped AS (
  SELECT file_id, record_no, replace(replace(price, '$', ''), ',', '') AS p,
         replace(replace(amount, '$', ''), ',', '') AS a
  FROM statement_rows
), bodies AS (
  SELECT file_id, record_no,
         regexp_full_match(p, '\(.*\)') AS p_neg,
         CASE WHEN regexp_full_match(p, '\(.*\)') THEN substr(p, 2, length(p) - 2) ELSE p END AS p_body,
         regexp_full_match(a, '\(.*\)') AS a_neg,
         CASE WHEN regexp_full_match(a, '\(.*\)') THEN substr(a, 2, length(a) - 2) ELSE a END AS a_body
  FROM stripped
)
SELECT file_id, record_no,
       CASE WHEN regexp_full_match(p_body, '[0-9]+(\.[0-9]+)?')
            THEN CASE WHEN p_neg THEN -TRY_CAST(p_body AS DECIMAL(18,4)) ELSE TRY_CAST(p_body AS DECIMAL(18,4)) END
       END AS price,
       CASE WHEN regexp_full_match(a_body, '[0-9]+(\.[0-9]+)?')
            THEN CASE WHEN a_neg THEN -TRY_CAST(a_body AS DECIMAL(18,2)) ELSE TRY_CAST(a_body AS DECIMAL(18,2)) END
       END AS amount
FROM bodies
