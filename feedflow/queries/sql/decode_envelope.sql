SELECT partition_no, offset_no, message_ts,
    try(decode(message_key)) AS key_text,
    text AS value_text,
    (message_key IS NOT NULL AND key_text IS NULL) OR (message_value IS NOT NULL AND text IS NULL)
        AS undecodable
FROM fetched_messages
