SELECT feed_id, moment::DATE AS live_date,
    count(DISTINCT moment) AS live_seconds, count(DISTINCT moment) / 86400 AS live_share
FROM (
    SELECT feed_id, timezone('UTC', published_at) + to_seconds(unnest(range(11))) AS moment
    FROM log_attempts
    WHERE published_at IS NOT NULL
)
GROUP BY feed_id, live_date
