SELECT *, timezone('UTC', message_ts)::DATE AS message_date, try(decode(message_value)) AS text
FROM topic_messages
WHERE topic = 'customer_feed'
