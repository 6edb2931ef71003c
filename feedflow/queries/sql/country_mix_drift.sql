WITH counts AS (
    SELECT ingest_date + age::INT AS ingest_date, country,
        count(*) FILTER (age = 0) AS on_day, count(*) FILTER (age > 0) AS earlier
    FROM (SELECT *, unnest(range(8)) AS age FROM clean_records WHERE country IS NOT NULL)
    GROUP BY 1, 2
), changes AS (
    SELECT *, sum(on_day) OVER one_day AS records, sum(earlier) OVER one_day AS baseline_records,
        on_day * baseline_records - earlier * records AS change
    FROM counts
    WINDOW one_day AS (PARTITION BY ingest_date)
)
SELECT ingest_date, records::BIGINT AS records, baseline_records::BIGINT AS baseline_records,
    sum(abs(change)) / (records * baseline_records) / 2 AS drift,
    first(country ORDER BY change DESC, country) AS top_gainer,
    max(change) / (records * baseline_records) AS top_gain
FROM changes
WHERE records > 0 AND baseline_records > 0
GROUP BY ingest_date, records, baseline_records
