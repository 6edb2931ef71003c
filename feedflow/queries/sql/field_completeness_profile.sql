SELECT ingest_date, field, count(*) AS records, count(*) - count(text) AS null_values,
    count(*) FILTER (regexp_full_match(text, ' *')) AS blank_values,
    count(DISTINCT text) AS distinct_values,
    min(length(text))::INT AS min_length, max(length(text))::INT AS max_length
FROM raw_records UNPIVOT INCLUDE NULLS (
    text FOR field IN (id, first_name, last_name, email, gender, ip_address, date, country)
)
GROUP BY ingest_date, field
