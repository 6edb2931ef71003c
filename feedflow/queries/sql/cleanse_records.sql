SELECT * EXCLUDE (ingest_ts) FROM clean_records
