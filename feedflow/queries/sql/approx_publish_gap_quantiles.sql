SELECT feed_id, len(sorted) AS gaps,
    sorted[(len(sorted) * 50 + 99) // 100] AS p50_seconds,
    sorted[(len(sorted) * 90 + 99) // 100] AS p90_seconds,
    sorted[(len(sorted) * 99 + 99) // 100] AS p99_seconds,
    sorted[-1] AS max_seconds
FROM (
    SELECT feed_id, list(gap_seconds ORDER BY gap_seconds) AS sorted
    FROM log_gaps
    WHERE gap_seconds IS NOT NULL
    GROUP BY feed_id
)
