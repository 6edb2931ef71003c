SELECT feed_id, published_at - to_seconds(gap_seconds) AS stalled_after,
    published_at AS resumed_at, gap_seconds
FROM log_gaps
WHERE gap_seconds > 10
