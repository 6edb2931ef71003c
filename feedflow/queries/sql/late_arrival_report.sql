WITH delays AS (
    SELECT feed_id,
        date_diff('second', ingest_ts, max(ingest_ts) OVER (PARTITION BY feed_id ORDER BY seq))
            AS behind
    FROM customer_records
)
SELECT feed_id, late, in_order,
    sorted[(late * 50 + 99) // 100] AS p50_seconds,
    sorted[(late * 99 + 99) // 100] AS p99_seconds,
    sorted[late] AS max_seconds
FROM (
    SELECT feed_id, count(*) FILTER (behind > 0) AS late, count(*) FILTER (behind = 0) AS in_order,
        list(behind ORDER BY behind) FILTER (behind > 0) AS sorted
    FROM delays
    GROUP BY feed_id
)
