-- The leading unsigned number of each quantity as decimal(18,6).
SELECT file_id, record_no,
       CASE WHEN regexp_extract(quantity, '^([0-9]+(\.[0-9]+)?)', 1) <> ''
            THEN TRY_CAST(regexp_extract(quantity, '^([0-9]+(\.[0-9]+)?)', 1) AS DECIMAL(18,6)) END AS quantity
FROM statement_rows
