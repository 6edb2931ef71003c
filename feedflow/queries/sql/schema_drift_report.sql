WITH members AS (
    SELECT feed_id, ingest_date, object, unnest(list_distinct(json_keys(object))) AS json_key
    FROM landed_records
), typed AS (
    SELECT *, lower(json_type(object, '$."' || json_key || '"')) AS kind FROM members
)
SELECT json_key,
    CASE WHEN kind = 'varchar' THEN 'string'
         WHEN kind IN ('boolean', 'null', 'array', 'object') THEN kind
         ELSE 'number' END AS json_type,
    json_key IN (
        'id', 'first_name', 'last_name', 'email', 'gender', 'ip_address', 'date', 'country'
    ) AS declared,
    count(*) AS records, count(DISTINCT feed_id) AS feeds,
    min(ingest_date) AS first_date, max(ingest_date) AS last_date
FROM typed
GROUP BY ALL
