WITH sends AS (
    SELECT * FROM log_attempts WHERE status = 'SUCCESS' AND published_at IS NOT NULL
), waits AS (
    SELECT record.feed_id, ingest_date,
        (epoch_us(ingest_ts) - epoch_us(published_at)) // 1000000 AS seconds
    FROM raw_records AS record
    ASOF LEFT JOIN sends
        ON sends.feed_id = record.feed_id AND sends.id = record.id AND ingest_ts >= published_at
)
SELECT feed_id, ingest_date, "matched", unmatched,
    sorted[("matched" * 50 + 99) // 100] AS p50_seconds,
    sorted[("matched" * 95 + 99) // 100] AS p95_seconds,
    sorted["matched"] AS max_seconds
FROM (
    SELECT feed_id, ingest_date,
        count(seconds) AS "matched", count(*) - count(seconds) AS unmatched,
        list(seconds ORDER BY seconds NULLS LAST) AS sorted
    FROM waits
    GROUP BY feed_id, ingest_date
)
