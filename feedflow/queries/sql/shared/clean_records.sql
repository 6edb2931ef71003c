SELECT seq, feed_id, ingest_ts, ingest_date, {{cleansed_fields}}
FROM raw_records
