SELECT id, first_name, last_name, email, gender, country, date, ip_address,
    min(ingest_ts) OVER (PARTITION BY id) AS first_seen, ingest_ts AS last_seen, seq AS last_seq
FROM clean_records
WHERE id <> ''
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingest_ts DESC, seq DESC) = 1
