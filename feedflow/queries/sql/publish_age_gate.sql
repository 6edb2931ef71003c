SELECT feed_id, report_date AS log_date, latest_seq, latest_published_at, age_seconds,
    age_seconds < 2 OR age_seconds > 10 AS gate_open
FROM daily_logs
