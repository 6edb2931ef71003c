SELECT seq, feed_id, folder_date, file_name, {{any_case_fields}}
FROM (SELECT *, {{leading_object}} AS object FROM (SELECT *, line AS text FROM data_lines))
WHERE object IS NOT NULL
