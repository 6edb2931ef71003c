WITH ends AS (
    SELECT seq, max(object_no) AS last_object_no, max_by(rest, object_no) AS rest
    FROM line_objects
    GROUP BY seq
)
SELECT feed_id, folder_date, count(*) AS line_count, count(*) - count(rest) AS ignored_lines,
    count(*) FILTER (regexp_matches(rest, '[^ \t\r\n,]')) AS broken_lines,
    sum(greatest(last_object_no, 0))::BIGINT AS fused_records
FROM daily_lines LEFT JOIN ends USING (seq)
WHERE regexp_matches(line, '[^ \t\r]')
GROUP BY feed_id, folder_date
