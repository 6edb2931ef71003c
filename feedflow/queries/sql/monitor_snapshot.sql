WITH ledgers AS (
    SELECT feed_id, ledger_date AS report_date, count(id) AS processed
    FROM ledger_entries
    GROUP BY feed_id, ledger_date
), profiles AS (
    SELECT feed_id, folder_date AS report_date, {{profile_figures}}
    FROM (
        SELECT *, count(*) OVER (PARTITION BY feed_id, folder_date, country) AS country_rows
        FROM stored_records
    )
    GROUP BY feed_id, folder_date
)
SELECT feed_id, report_date,
    CASE WHEN age_seconds <= 10 THEN 'Streaming Now' ELSE 'Not Streaming Now' END AS liveness,
    {{transfer_or_zeros}},
    {{profile_or_zeros}}
FROM daily_logs
FULL JOIN ledgers USING (feed_id, report_date)
FULL JOIN profiles USING (feed_id, report_date)
