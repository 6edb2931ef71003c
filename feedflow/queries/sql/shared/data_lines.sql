SELECT * REPLACE (regexp_replace(line, '\r$', '') AS line)
FROM daily_lines
WHERE ends_with(file_name, '.json') AND regexp_matches(line, '[^ \t\r]')
