SELECT * FROM log_attempts
