WITH RECURSIVE objects AS (
    SELECT seq, -1 AS object_no, feed_id, folder_date, NULL::VARCHAR AS object, line AS rest
    FROM data_lines
    UNION ALL
    SELECT seq, object_no + 1, feed_id, folder_date, found, text[length(found) + 1:]
    FROM (
        SELECT *, {{leading_object}} AS found
        FROM (SELECT *, regexp_replace(rest, '^[ \t\r\n,]*', '') AS text FROM objects)
    )
    WHERE found IS NOT NULL
)
SELECT * FROM objects
