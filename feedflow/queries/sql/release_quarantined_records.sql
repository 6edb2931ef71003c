WITH quarantined AS (
    SELECT seq
    FROM (SELECT seq, {{cleansed_fields}} FROM landed_records)
    WHERE coalesce(id, '') = '' OR date IS NULL OR ip_address = '000.00.00.000'
), allowed AS (
    SELECT * REPLACE (
        trim(ip_address, E' \t\r\n') AS ip_address,
        regexp_replace(trim(date, E' \t\r\n'), '^([0-9]{4})-([0-9]{2})-([0-9]{2})$', '\3/\2/\1')
            AS date
    )
    FROM landed_records SEMI JOIN quarantined USING (seq)
), judged AS (
    SELECT *,
        CASE WHEN object IS NULL THEN 'unreadable' ELSE nullif(concat_ws(
            ',',
            CASE WHEN coalesce(id, '') = '' THEN 'no_id' END,
            CASE WHEN date IS NULL THEN 'bad_date' END,
            CASE WHEN ip_address = '000.00.00.000' THEN 'bad_ip' END
        ), '') END AS reasons
    FROM (SELECT seq, feed_id, ingest_date, object, {{cleansed_fields}} FROM allowed)
)
SELECT seq, feed_id, ingest_date, true AS released, reasons,
    id, first_name, last_name, email, gender, country, date, ip_address
FROM judged
WHERE reasons IS NULL
UNION ALL BY NAME
SELECT seq, feed_id, ingest_date, false AS released, reasons FROM judged WHERE reasons IS NOT NULL
