SELECT feed_id, log_date, regexp_replace(line, '\r$', '') AS line
FROM publish_log
WHERE log_date <> DATE '2024-03-10' AND regexp_matches(line, '[^ \t\r]')
UNION ALL
SELECT feed_id, log_date, log_line FROM document_attempts WHERE log_date = DATE '2024-03-10'
