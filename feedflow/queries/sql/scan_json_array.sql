SELECT document_id, element_no, feed_id, object IS NOT NULL AS is_record,
    id, first_name, last_name, email, gender, ip_address, date, country
FROM document_elements
