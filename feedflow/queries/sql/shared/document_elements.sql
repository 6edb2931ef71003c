SELECT *, {{exact_fields}}
FROM (
    SELECT document_id, element_no::INT AS element_no, feed_id, received_at,
        CASE WHEN json_type(element) = 'OBJECT' THEN element::VARCHAR END AS object
    FROM (
        SELECT * EXCLUDE (body, elements),
            unnest(elements) AS element, unnest(range(len(elements))) AS element_no
        FROM (SELECT *, json_extract(body, '$[*]') AS elements FROM readable_documents)
    )
)
