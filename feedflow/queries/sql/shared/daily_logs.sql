SELECT feed_id, log_date AS report_date,
    count(id) AS published,
    count(*) FILTER (status = 'SUCCESS') AS succeeded,
    count(*) FILTER (status = 'FAILURE') AS failed,
    max(seq) FILTER (published_at IS NOT NULL) AS latest_seq,
    max_by(published_at, seq) FILTER (published_at IS NOT NULL) AS latest_published_at,
    (epoch(log_date + 1) - epoch(latest_published_at))::BIGINT AS age_seconds
FROM log_attempts
GROUP BY feed_id, log_date
