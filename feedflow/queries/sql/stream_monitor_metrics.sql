WITH profiles AS (
    SELECT feed_id, ingest_date AS report_date, count(id) AS processed, {{profile_figures}}
    FROM (
        SELECT *, count(*) OVER (PARTITION BY feed_id, ingest_date, country) AS country_rows
        FROM clean_records
    )
    GROUP BY feed_id, ingest_date
)
SELECT feed_id, report_date, {{transfer_or_zeros}}, {{profile_or_zeros}}
FROM daily_logs FULL JOIN profiles USING (feed_id, report_date)
