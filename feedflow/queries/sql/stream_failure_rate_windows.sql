SELECT feed_id, to_timestamp(slot * 300) AS window_start, count(*) AS attempts,
    count(*) FILTER (status = 'FAILURE') AS failed, failed / attempts AS failure_rate
FROM (
    SELECT *, floor(epoch(published_at) / 300) - unnest([0, 1]) AS slot
    FROM log_outcomes
    WHERE published_at IS NOT NULL
)
GROUP BY feed_id, slot
