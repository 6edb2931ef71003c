WITH events AS (
    SELECT feed_id, log_date AS report_date, 1 AS change FROM log_attempts WHERE status = 'SUCCESS'
    UNION ALL
    SELECT feed_id, ledger_date, -1 FROM ledger_entries WHERE id IS NOT NULL
), days AS (
    SELECT feed_id,
        unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY))::DATE
            AS report_date
    FROM events
    GROUP BY feed_id
)
SELECT *, (sum(succeeded - processed) OVER (PARTITION BY feed_id ORDER BY report_date))::BIGINT
    AS backlog
FROM (
    SELECT feed_id, report_date,
        count(*) FILTER (change = 1) AS succeeded, count(*) FILTER (change = -1) AS processed
    FROM days LEFT JOIN events USING (feed_id, report_date)
    GROUP BY feed_id, report_date
)
