WITH overdue AS (
    SELECT feed_id, id, max(seq) AS failed_seq
    FROM log_outcomes
    WHERE id IS NOT NULL
    GROUP BY feed_id, id
    HAVING max_by(status, seq) = 'FAILURE'
), newest AS (
    SELECT id, document_id, element_no, {{message_text}} AS message
    FROM document_elements
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY received_at DESC, document_id DESC, element_no DESC
    ) = 1
)
SELECT feed_id, id, failed_seq, message IS NOT NULL AS resent, document_id, element_no, message
FROM overdue LEFT JOIN newest USING (id)
