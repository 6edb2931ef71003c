WITH spellings AS (
    SELECT country, regexp_replace(lower(country), '\PL', '', 'g') AS skeleton,
        count(*) AS records, min(seq) AS first_seq
    FROM clean_records
    GROUP BY country
)
SELECT country AS variant, records,
    first(country) OVER by_use AS usual_spelling, first(records) OVER by_use AS usual_records
FROM spellings
WHERE skeleton <> ''
WINDOW by_use AS (PARTITION BY skeleton ORDER BY records DESC, first_seq)
QUALIFY variant <> usual_spelling
