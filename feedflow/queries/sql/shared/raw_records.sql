SELECT * RENAME (date_text AS date), timezone('UTC', ingest_ts)::DATE AS ingest_date
FROM customer_records
