SELECT grouping(ingest_date, country, gender)::INT AS total_level, ingest_date, country, gender,
    count(*) AS records, count(DISTINCT id) AS distinct_ids
FROM clean_records
GROUP BY CUBE (ingest_date, country, gender)
HAVING count(*) > 0
