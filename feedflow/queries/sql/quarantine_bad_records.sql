WITH judged AS (
    SELECT seq, feed_id, ingest_date,
        CASE WHEN object IS NULL THEN 'unreadable' ELSE nullif(concat_ws(
            ',',
            CASE WHEN coalesce(id, '') = '' THEN 'no_id' END,
            CASE WHEN date IS NULL THEN 'bad_date' END,
            CASE WHEN ip_address = '000.00.00.000' THEN 'bad_ip' END
        ), '') END AS reasons
    FROM (SELECT seq, feed_id, ingest_date, object, {{cleansed_fields}} FROM landed_records)
)
SELECT seq, feed_id, ingest_date,
    CASE WHEN reasons IS NULL THEN 'clean' ELSE 'quarantine' END AS destination, reasons
FROM judged
