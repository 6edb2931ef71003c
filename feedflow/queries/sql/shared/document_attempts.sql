SELECT document_id, element_no, feed_id, timezone('UTC', received_at)::DATE AS log_date,
    CASE WHEN object IS NULL THEN 'FAILURE' ELSE 'SUCCESS' END AS status,
    {{message_text}} AS message,
    concat('[id]=', id, ':', status, ':', strftime(timezone('UTC', received_at), '%Y%m%d%H%M%S'))
        AS log_line
FROM document_elements
