SELECT feed_id, log_date AS report_date, 'status' AS series, status AS label, count(*) AS total
FROM log_attempts
GROUP BY ALL
UNION ALL
SELECT feed_id, folder_date, 'country', country, count(*)
FROM stored_records
WHERE country IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT feed_id, ledger_date, 'processed', NULL, count(*)
FROM ledger_entries
WHERE id IS NOT NULL
GROUP BY ALL
