WITH active AS (
    SELECT DISTINCT id, ingest_date, min(ingest_date) OVER (PARTITION BY id) AS first_date
    FROM raw_records
    WHERE id IS NOT NULL
), lapses AS (
    SELECT earlier.ingest_date + 1 AS ingest_date, count(*) AS lapsed
    FROM active AS earlier
    ANTI JOIN active AS later
        ON later.id = earlier.id AND later.ingest_date = earlier.ingest_date + 1
    GROUP BY 1
), days AS (
    SELECT ingest_date, count(*) AS active_ids,
        count(*) FILTER (ingest_date = first_date) AS new_ids
    FROM active
    GROUP BY ingest_date
)
SELECT days.*, active_ids - new_ids AS returning_ids, coalesce(lapsed, 0) AS lapsed_ids,
    (sum(new_ids) OVER (ORDER BY ingest_date))::BIGINT AS total_ids
FROM days LEFT JOIN lapses USING (ingest_date)
