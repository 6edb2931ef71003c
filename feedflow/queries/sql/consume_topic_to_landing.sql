SELECT DISTINCT partition_no, offset_no, message_ts, text AS payload
FROM fetched_messages
WHERE text IS NOT NULL
