WITH messages AS (
    SELECT topic, partition_no, offset_no,
        epoch_us(min(appended_at)) AS appended_at,
        epoch_us(greatest(min(appended_at), min(fetched_at))) AS consumed_at
    FROM topic_fetches
    GROUP BY ALL
), hours AS (
    SELECT DISTINCT topic, partition_no,
        moment // 3600000000 * 3600000000 AS begins, begins + 3600000000 AS ends
    FROM (SELECT *, unnest([appended_at, consumed_at]) AS moment FROM messages)
)
SELECT topic, partition_no, to_timestamp(begins // 1000000) AS hour_start,
    count(*) FILTER (appended_at >= begins) AS appended,
    count(*) FILTER (consumed_at >= begins AND consumed_at < ends) AS consumed,
    max(offset_no) AS newest_offset,
    max(offset_no) FILTER (consumed_at < ends) AS consumed_offset,
    newest_offset - consumed_offset AS offset_lag,
    count(*) FILTER (consumed_at >= ends) AS waiting,
    (ends - min(appended_at) FILTER (consumed_at >= ends)) // 1000000 AS oldest_wait_seconds
FROM hours JOIN messages USING (topic, partition_no)
WHERE appended_at < ends
GROUP BY topic, partition_no, begins, ends
