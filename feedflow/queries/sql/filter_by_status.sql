SELECT seq, feed_id, log_date, id, published_at FROM log_attempts WHERE status = 'FAILURE'
