-- Per run: operations, successes, failures, durations and success rate (exact repeats once).
WITH d AS (SELECT DISTINCT ON (run_id, operation) * FROM run_log)
SELECT run_id, count(*) AS total_operations, count(*) FILTER (WHERE success) AS successful_operations,
       count(*) FILTER (WHERE NOT success) AS failed_operations, sum(duration) AS total_duration,
       sum(duration) / count(*) AS average_duration,
       count(*) FILTER (WHERE success) * 100.0 / count(*) AS success_rate
FROM d GROUP BY run_id
