-- Per operation: runs, failures, failure rate, mean and max duration, most recent failure message.
WITH d AS (SELECT DISTINCT ON (run_id, operation) * FROM run_log)
SELECT operation, count(*) AS runs, count(*) FILTER (WHERE NOT success) AS failures,
       count(*) FILTER (WHERE NOT success) * 100.0 / count(*) AS failure_rate,
       avg(duration) AS mean_duration, max(duration) AS max_duration,
       arg_max(error_message, (start_time, run_id)) FILTER (WHERE NOT success) AS last_error
FROM d GROUP BY operation
