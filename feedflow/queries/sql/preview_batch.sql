SELECT feed_id, file_name,
    (row_number() OVER (PARTITION BY feed_id, file_name ORDER BY seq))::INT AS row_no,
    seq,
    count(*) OVER (PARTITION BY feed_id, file_name) AS batch_records,
    id, first_name, last_name, email, gender, country, date, ip_address
FROM cleansed_landing
QUALIFY row_no <= 20
