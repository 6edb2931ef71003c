WITH records AS (
    SELECT seq, object_no, feed_id, folder_date, {{any_case_fields}}
    FROM line_objects
    WHERE object_no >= 0
)
SELECT seq, object_no, feed_id, folder_date, {{cleansed_fields}}
FROM (
    SELECT * REPLACE (regexp_replace(date, '^(\d{4})-(\d\d)-(\d\d)$', '\3/\2/\1') AS date)
    FROM records
)
