SELECT log_date, status, count(*) AS attempts,
    count(*) / sum(count(*)) OVER (PARTITION BY log_date) AS share
FROM log_attempts
GROUP BY log_date, status
