WITH files AS (
    SELECT DISTINCT feed_id, folder_date, file_name
    FROM daily_lines
    WHERE ends_with(file_name, '.json')
), profiles AS (
    SELECT feed_id, folder_date, file_name, {{profile_figures}}
    FROM (
        SELECT *,
            count(*) OVER (PARTITION BY feed_id, folder_date, file_name, country) AS country_rows
        FROM stored_records
    )
    GROUP BY feed_id, folder_date, file_name
)
SELECT feed_id, folder_date, file_name, {{profile_or_zeros}}
FROM files LEFT JOIN profiles USING (feed_id, folder_date, file_name)
