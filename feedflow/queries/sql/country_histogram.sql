SELECT ingest_date, country, count(*) AS records, min(seq) AS first_seq
FROM clean_records
WHERE country IS NOT NULL
GROUP BY ingest_date, country
