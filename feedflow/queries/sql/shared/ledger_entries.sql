SELECT seq, feed_id, ledger_date, nullif(fields[list_position(header, 'ID')], '') AS id
FROM (
    SELECT *, first(fields) OVER file AS header, row_number() OVER file AS line_no
    FROM (
        SELECT *, string_split(regexp_replace(line, '\r$', ''), ':') AS fields
        FROM processed_ledger
        WHERE regexp_matches(line, '[^ \t\r]')
    )
    WINDOW file AS (PARTITION BY feed_id, ledger_date, file_name ORDER BY seq)
)
WHERE line_no > 1 AND list_contains(header, 'ID')
