WITH changes AS (
    SELECT *, [first_name, last_name, email, gender, country] AS details,
        details IS DISTINCT FROM lag(details) OVER (PARTITION BY id ORDER BY ingest_ts, seq)
            AS changed
    FROM clean_records
    WHERE id <> ''
), numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY id ORDER BY ingest_ts, seq) AS version_no
    FROM changes
)
SELECT id, version_no, first_name, last_name, email, gender, country,
    min(ingest_ts) AS valid_from,
    lead(min(ingest_ts)) OVER (PARTITION BY id ORDER BY version_no) AS valid_to,
    count(*) AS records
FROM numbered
GROUP BY id, version_no, first_name, last_name, email, gender, country
