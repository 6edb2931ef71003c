SELECT feed_id, min(published_at) AS started_at, max(published_at) AS ended_at,
    count(*) AS attempts, count(*) FILTER (status = 'FAILURE') AS failed,
    (attempts - 1) / nullif(date_diff('second', started_at, ended_at), 0) AS per_second
FROM (
    SELECT *, count(*) FILTER (gap_seconds > 10) OVER in_time AS session_no
    FROM log_gaps
    WINDOW in_time AS (PARTITION BY feed_id ORDER BY published_at, seq)
)
GROUP BY feed_id, session_no
