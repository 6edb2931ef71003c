WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER fifty AS passage
    FROM words
    WINDOW fifty AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER fifty = 50
), repeats AS (
    SELECT doc_id, place, true AS repeated
    FROM windows
    QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), judged AS (
    SELECT doc_id, place, word,
        count(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) > 0 AS removed
    FROM words LEFT JOIN repeats USING (doc_id, place)
)
SELECT doc_id,
    count(word) AS n_words,
    count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
