-- Statement dates as dates: M/d/yyyy only, NULL for anything else or an impossible date.
SELECT file_id, record_no,
       CASE WHEN regexp_full_match(activity_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN CAST(try_strptime(activity_date, '%m/%d/%Y') AS DATE) END AS activity_date,
       CASE WHEN regexp_full_match(process_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN CAST(try_strptime(process_date, '%m/%d/%Y') AS DATE) END AS process_date,
       CASE WHEN regexp_full_match(settle_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN CAST(try_strptime(settle_date, '%m/%d/%Y') AS DATE) END AS settle_date
FROM statement_rows
