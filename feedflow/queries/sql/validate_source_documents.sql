WITH counted AS (
    SELECT document_id,
        count(element_no) AS elements,
        count(element_no) - count(object) AS non_records,
        count(object) - count(id) AS without_id,
        count(id) - count(DISTINCT id) AS repeated_ids
    FROM readable_documents LEFT JOIN document_elements USING (document_id)
    GROUP BY document_id
)
SELECT document_id, feed_id,
    CASE WHEN elements IS NOT NULL THEN 'ok'
         WHEN regexp_matches(body, '[^ \t\r\n]') THEN 'unreadable'
         ELSE 'missing' END AS verdict,
    elements, non_records, without_id, repeated_ids,
    CASE WHEN verdict <> 'missing'
         THEN nullif(min(document_id) OVER (PARTITION BY feed_id, body), document_id) END AS copy_of
FROM source_documents LEFT JOIN counted USING (document_id)
