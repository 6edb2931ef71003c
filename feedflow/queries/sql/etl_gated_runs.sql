WITH runs AS (
    SELECT TIMESTAMPTZ '2024-03-11 00:00:00+00' - to_seconds(unnest([40, 20, 0])) AS run_at
), open_gates AS (
    SELECT feed_id, run_at, date_diff('second', arg_max(published_at, seq), run_at) AS age_seconds
    FROM log_attempts JOIN runs ON published_at <= run_at
    GROUP BY feed_id, run_at
    HAVING age_seconds NOT BETWEEN 2 AND 10
), first_chances AS (
    SELECT seq, feed_id, min(run_at) AS run_at, arg_min(age_seconds, run_at) AS age_seconds
    FROM landing_lines JOIN open_gates USING (feed_id)
    WHERE landed_at <= open_gates.run_at
    GROUP BY seq, feed_id
), releases AS (
    SELECT *, row_number() OVER (PARTITION BY feed_id, run_at ORDER BY seq) <= 20 AS previewed
    FROM first_chances JOIN cleansed_landing USING (seq, feed_id)
)
SELECT seq, feed_id, run_at, age_seconds, previewed, ingest_date,
    id, first_name, last_name, email, gender, country, date, ip_address
FROM (SELECT seq, feed_id FROM cleansed_landing) LEFT JOIN releases USING (seq, feed_id)
