WITH profiles AS (
    SELECT message_date, {{profile_figures}}
    FROM (
        SELECT *, [epoch_us(message_ts), partition_no, offset_no] AS seq,
            count(*) OVER (PARTITION BY message_date, country) AS country_rows
        FROM topic_records
        WHERE object IS NOT NULL
    )
    GROUP BY message_date
), rejections AS (
    SELECT message_date, count(*) - count(object) AS rejected
    FROM topic_records
    GROUP BY message_date
)
SELECT message_date, rejected, {{profile_or_zeros}}
FROM rejections LEFT JOIN profiles USING (message_date)
