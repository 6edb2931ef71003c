SELECT seq, feed_id, id, published_at
FROM log_attempts AS send
WHERE status = 'SUCCESS' AND id IS NOT NULL AND published_at IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM customer_records AS record
    WHERE record.feed_id = send.feed_id AND record.id = send.id
        AND ingest_ts BETWEEN published_at AND published_at + INTERVAL 20 SECOND
)
