-- Descriptions with only the first line feed replaced by a pipe.
SELECT file_id, record_no, regexp_replace(description, '^([^\n]*)\n', '\1|') AS description
FROM statement_rows
