WITH latest AS (
    SELECT * FROM log_attempts
    WHERE published_at IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY feed_id)
)
SELECT feed_id, id AS latest_id, status AS latest_status, published_at AS latest_published_at,
    (epoch(DATE '2024-03-11') - epoch(published_at))::BIGINT AS age_seconds,
    CASE WHEN age_seconds <= 10 THEN 'Streaming Now' ELSE 'Not Streaming Now' END AS liveness
FROM (SELECT DISTINCT feed_id FROM publish_log) LEFT JOIN latest USING (feed_id)
