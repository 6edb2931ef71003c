SELECT listed.feed_id, listed.ledger_date, file_name, count(entry.seq) > 0 AS has_id_column,
    count(*) - 1 AS entries, count(*) - 1 - count(id) AS uncounted
FROM processed_ledger AS listed LEFT JOIN ledger_entries AS entry ON entry.seq = listed.seq
WHERE regexp_matches(line, '[^ \t\r]')
GROUP BY listed.feed_id, listed.ledger_date, file_name
HAVING uncounted > 0
