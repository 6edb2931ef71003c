SELECT feed_id, log_date, count(*) AS attempts,
    count(*) FILTER (id IS NULL) AS missing_id,
    count(*) FILTER (status IS NULL OR status NOT IN ('SUCCESS', 'FAILURE')) AS unknown_status,
    count(*) FILTER (published_at IS NULL) AS invalid_time,
    count(*) FILTER (timezone('UTC', published_at)::DATE <> log_date) AS other_day,
    count(*) FILTER (published_at < previous_at) AS backwards,
    count(*) - count(DISTINCT [id, status, stamp]) AS repeated
FROM (
    SELECT *, lag(published_at IGNORE NULLS) OVER daily_log AS previous_at
    FROM log_attempts
    WINDOW daily_log AS (PARTITION BY feed_id, log_date ORDER BY seq)
)
GROUP BY feed_id, log_date
