SELECT *, date_diff('second', lag(published_at) OVER in_time, published_at) AS gap_seconds
FROM log_attempts
WHERE published_at IS NOT NULL
WINDOW in_time AS (PARTITION BY feed_id ORDER BY published_at, seq)
