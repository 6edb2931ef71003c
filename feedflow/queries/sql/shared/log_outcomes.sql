SELECT * FROM log_attempts WHERE status IN ('SUCCESS', 'FAILURE')
