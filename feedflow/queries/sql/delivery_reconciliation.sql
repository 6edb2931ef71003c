WITH sends AS (
    SELECT feed_id, id, count(*) AS n FROM log_attempts WHERE status = 'SUCCESS' GROUP BY ALL
), arrivals AS (
    SELECT feed_id, id, count(*) AS n FROM customer_records GROUP BY ALL
), entries AS (
    SELECT feed_id, id, count(*) AS n FROM ledger_entries GROUP BY ALL
)
SELECT feed_id, id, coalesce(sends.n, 0) AS succeeded, coalesce(arrivals.n, 0) AS delivered,
    coalesce(entries.n, 0) AS processed,
    succeeded - delivered AS undelivered, delivered - processed AS unprocessed
FROM sends FULL JOIN arrivals USING (feed_id, id) FULL JOIN entries USING (feed_id, id)
WHERE id <> '' AND (undelivered <> 0 OR unprocessed <> 0)
