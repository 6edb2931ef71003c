SELECT *,
    CASE WHEN regexp_full_match(stamp, '[0-9]{14}') AND left(stamp, 4) <> '0000'
         THEN timezone('UTC', try_strptime(stamp, '%Y%m%d%H%M%S')) END AS published_at
FROM (
    SELECT seq, feed_id, log_date,
        nullif(regexp_replace(fields[1], '^\[id\]=', ''), '') AS id,
        nullif(fields[2], '') AS status,
        nullif(fields[3], '') AS stamp
    FROM (SELECT *, string_split(regexp_replace(line, '\r$', ''), ':') AS fields FROM publish_log)
    WHERE regexp_matches(line, '[^ \t\r]')
)
