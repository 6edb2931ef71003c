SELECT id, first_name, last_name, email, gender, country, date, ip_address,
    message_ts, partition_no, offset_no
FROM topic_records
WHERE id <> ''
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY message_ts DESC, partition_no DESC, offset_no DESC
) = 1
