WITH arrivals AS (
    SELECT feed_id, ingest_date AS report_date, count(id) AS processed
    FROM raw_records
    GROUP BY feed_id, ingest_date
)
SELECT feed_id, report_date, {{transfer_or_zeros}}
FROM daily_logs FULL JOIN arrivals USING (feed_id, report_date)
