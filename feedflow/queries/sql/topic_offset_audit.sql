WITH messages AS (
    SELECT topic, partition_no, offset_no, message_ts, count(*) AS fetches
    FROM topic_messages
    GROUP BY topic, partition_no, offset_no, message_ts
), marked AS (
    SELECT *, coalesce(offset_no - max(offset_no) OVER earlier - 1, 0) AS hole,
        max(message_ts) OVER earlier AS newest_before
    FROM messages
    WINDOW earlier AS (
        PARTITION BY topic, partition_no ORDER BY offset_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT topic, partition_no, sum(fetches)::BIGINT AS fetched, count(*) AS messages,
    (sum(fetches) - count(*))::BIGINT AS refetched,
    min(offset_no) AS first_offset, max(offset_no) AS last_offset,
    max(offset_no) - min(offset_no) + 1 - count(*) AS missing_offsets,
    count(*) FILTER (hole > 0) AS holes, max(hole) AS longest_hole,
    count(*) FILTER (message_ts < newest_before - INTERVAL 10 SECOND) AS late_messages
FROM marked
GROUP BY topic, partition_no
