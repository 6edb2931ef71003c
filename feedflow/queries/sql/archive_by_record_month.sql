SELECT coalesce(left(date, 7), 'unknown') AS record_month,
    count(*) AS records, count(DISTINCT id) AS distinct_ids,
    min(date) AS first_date, max(date) AS last_date, count(DISTINCT ingest_date) AS ingest_days
FROM clean_records
GROUP BY record_month
