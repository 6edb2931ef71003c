SELECT ingest_date, {{profile_figures}}
FROM (
    SELECT *, count(*) OVER (PARTITION BY ingest_date, country) AS country_rows FROM clean_records
)
GROUP BY ingest_date
