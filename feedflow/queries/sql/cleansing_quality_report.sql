SELECT raw.feed_id, raw.ingest_date, count(*) AS records,
    count(*) - count(raw.country) AS missing_country,
    count(*) FILTER (clean.country <> raw.country) AS recased_country,
    count(*) - count(raw.date) AS missing_date,
    count(raw.date) - count(clean.date) AS invalid_date,
    count(*) - count(raw.ip_address) AS missing_ip,
    count(raw.ip_address) FILTER (clean.ip_address = '000.00.00.000') AS invalid_ip,
    count(clean.date) FILTER (clean.ip_address <> '000.00.00.000') / count(*) AS intact_share
FROM raw_records AS raw JOIN clean_records AS clean USING (seq)
GROUP BY raw.feed_id, raw.ingest_date
