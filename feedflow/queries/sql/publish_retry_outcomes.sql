WITH marked AS (
    SELECT *, min(seq) FILTER (status = 'FAILURE') OVER (PARTITION BY feed_id, id) AS first_failure
    FROM log_outcomes
    WHERE id IS NOT NULL
), outcomes AS (
    SELECT feed_id, id, count(*) AS attempts, count(*) FILTER (status = 'FAILURE') AS failures,
        first_failure AS first_failure_seq,
        min(seq) FILTER (status = 'SUCCESS' AND seq > first_failure) AS recovery_seq,
        max_by(status, seq) AS last_status
    FROM marked
    GROUP BY feed_id, id, first_failure
)
SELECT outcomes.* EXCLUDE (last_status),
    date_diff('second', failure.published_at, recovery.published_at) AS seconds_to_recover,
    last_status
FROM outcomes
JOIN marked AS failure ON failure.seq = first_failure_seq
LEFT JOIN marked AS recovery ON recovery.seq = recovery_seq
