SELECT seq, feed_id, id, first_name, last_name, email, gender, ip_address, date, country,
    CASE WHEN object IS NULL THEN regexp_replace(line, '\r$', '') END AS corrupt_record
FROM landed_records
