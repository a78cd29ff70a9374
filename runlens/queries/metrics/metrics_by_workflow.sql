SELECT pipeline_name,
  count(status) AS total_runs,
  count(*) FILTER (status = 'Succeeded') AS successful_runs,
  count(*) FILTER (status = 'Failed') AS failed_runs,
  coalesce(avg(nullif(duration_ms, 0)), 0) AS average_duration_ms,
  if(total_runs = 0, 0, successful_runs / total_runs * 100) AS success_rate
FROM run_history WHERE last_updated >= '2024-01-24 00:00:00+00' GROUP BY pipeline_name
