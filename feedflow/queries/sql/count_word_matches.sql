SELECT feed_id, folder_date, file_name,
    count(*) FILTER (word = 'Male') AS male_matches,
    count(*) FILTER (word = 'Female') AS female_matches
FROM (
    SELECT feed_id, folder_date, file_name, regexp_split_to_table(line, '[^\pL\p{Nd}_]+') AS word
    FROM daily_lines
    WHERE ends_with(file_name, '.json')
)
GROUP BY feed_id, folder_date, file_name
