WITH logs AS (
    SELECT feed_id, sum(published)::BIGINT AS published, sum(succeeded)::BIGINT AS succeeded,
        sum(failed)::BIGINT AS failed,
        max_by(latest_published_at, latest_seq) AS latest_published_at
    FROM daily_logs
    GROUP BY feed_id
), ledgers AS (
    SELECT feed_id, count(id) AS processed FROM ledger_entries GROUP BY feed_id
), profiles AS (
    SELECT feed_id, {{profile_figures}}
    FROM (
        SELECT *, count(*) OVER (PARTITION BY feed_id, country) AS country_rows FROM clean_records
    )
    GROUP BY feed_id
)
SELECT feed_id, {{transfer_or_zeros}}, {{profile_or_zeros}},
    CASE WHEN latest_published_at >= TIMESTAMPTZ '2024-03-10 23:59:50+00' THEN 'Streaming Now'
         ELSE 'Not Streaming Now' END AS liveness
FROM logs FULL JOIN ledgers USING (feed_id) FULL JOIN profiles USING (feed_id)
