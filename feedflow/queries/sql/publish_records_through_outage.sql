SELECT seq, feed_id, ingest_date AS log_date,
    CASE WHEN hour(timezone('UTC', ingest_ts)) = 3 THEN 'FAILURE' ELSE 'SUCCESS' END AS status,
    CASE WHEN status = 'SUCCESS' THEN to_json(
        struct_pack(id, first_name, last_name, email, gender, ip_address, date, country)
    )::VARCHAR END AS message,
    concat('[id]=', id, ':', status, ':', strftime(timezone('UTC', ingest_ts), '%Y%m%d%H%M%S'))
        AS log_line
FROM raw_records
