SELECT feed_id, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS failures,
    min(published_at) AS started_at, max(published_at) AS ended_at,
    max(seq) < max(feed_end) AS recovered
FROM (
    SELECT *,
        count(*) FILTER (status = 'SUCCESS') OVER (PARTITION BY feed_id ORDER BY seq) AS successes,
        max(seq) OVER (PARTITION BY feed_id) AS feed_end
    FROM log_outcomes
)
WHERE status = 'FAILURE'
GROUP BY feed_id, successes
