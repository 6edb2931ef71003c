SELECT field, field_value, count(*) AS approx_records,
    (sum(count(*)) OVER (PARTITION BY field))::BIGINT AS field_records
FROM clean_records UNPIVOT (field_value FOR field IN (id, email, ip_address, country))
GROUP BY field, field_value
QUALIFY approx_records * 200 >= field_records
