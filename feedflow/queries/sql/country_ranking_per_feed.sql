WITH counts AS (
    SELECT feed_id, country, count(*) AS records, min(seq) AS first_seq,
        count(*) / sum(count(*)) OVER (PARTITION BY feed_id) AS share
    FROM clean_records
    WHERE country IS NOT NULL
    GROUP BY feed_id, country
)
SELECT feed_id, side,
    (row_number() OVER (
        PARTITION BY feed_id, side
        ORDER BY CASE WHEN side = 'most' THEN -records ELSE records END, first_seq
    ))::INT AS place,
    country, records, share
FROM (SELECT *, unnest(['most', 'least']) AS side FROM counts)
QUALIFY place <= 5
