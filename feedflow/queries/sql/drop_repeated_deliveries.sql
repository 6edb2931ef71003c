SELECT *, count(*) OVER delivery AS copies
FROM customer_records
WINDOW delivery AS (
    PARTITION BY feed_id, id, first_name, last_name, email, gender, ip_address, date_text, country
)
QUALIFY seq = min(seq) OVER delivery
