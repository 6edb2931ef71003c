SELECT message_date, message_ts, partition_no, offset_no, object, {{cleansed_fields}}
FROM (
    SELECT *, {{exact_fields}}
    FROM (SELECT *, {{leading_object}} AS object FROM (SELECT DISTINCT * FROM fetched_messages))
)
