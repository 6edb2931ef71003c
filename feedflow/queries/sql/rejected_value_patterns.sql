WITH rejected AS (
    SELECT 'date' AS field, seq, raw.feed_id, raw.date AS text
    FROM raw_records AS raw JOIN clean_records AS clean USING (seq)
    WHERE clean.date IS NULL
    UNION ALL
    SELECT 'ip_address', seq, raw.feed_id, raw.ip_address
    FROM raw_records AS raw JOIN clean_records AS clean USING (seq)
    WHERE clean.ip_address = '000.00.00.000'
)
SELECT field,
    regexp_replace(regexp_replace(text, '[0-9]', '9', 'g'), '[A-Za-z]', 'a', 'g') AS shape,
    count(*) AS records, count(DISTINCT feed_id) AS feeds, min_by(text, seq) AS example
FROM rejected
WHERE text IS NOT NULL
GROUP BY field, shape
