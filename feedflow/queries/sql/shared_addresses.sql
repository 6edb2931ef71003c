SELECT ip_address, count(DISTINCT id) AS distinct_ids, count(*) AS records,
    count(DISTINCT country) AS distinct_countries,
    min(ingest_ts) AS first_seen, max(ingest_ts) AS last_seen
FROM clean_records
WHERE ip_address <> '000.00.00.000'
GROUP BY ip_address
HAVING distinct_ids > 1
