SELECT 'stored' AS origin, * EXCLUDE (file_name) RENAME (folder_date AS ingest_date)
FROM stored_records
WHERE folder_date NOT BETWEEN DATE '2024-02-26' AND DATE '2024-03-03'
UNION ALL
SELECT 'rebuilt', * EXCLUDE (ingest_ts)
FROM clean_records
WHERE ingest_date BETWEEN DATE '2024-02-26' AND DATE '2024-03-03'
