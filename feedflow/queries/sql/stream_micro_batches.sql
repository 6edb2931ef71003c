SELECT date_trunc('second', message_ts) AS slice_start,
    count(*) AS fetched,
    count(*) - count(message_value) AS null_values,
    coalesce(sum(octet_length(message_value)), 0)::BIGINT AS payload_bytes,
    coalesce(max(octet_length(message_value)), 0) AS largest_bytes
FROM fetched_messages
GROUP BY slice_start
