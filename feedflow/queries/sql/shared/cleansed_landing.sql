SELECT seq, feed_id, file_name, ingest_date, {{cleansed_fields}}
FROM landed_records
