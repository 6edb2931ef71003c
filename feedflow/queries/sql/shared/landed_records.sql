SELECT *, timezone('UTC', landed_at)::DATE AS ingest_date, {{exact_fields}}
FROM (
    SELECT *, {{leading_object}} AS object
    FROM (SELECT *, line AS text FROM landing_lines WHERE regexp_matches(line, '[^ \t\r]'))
)
