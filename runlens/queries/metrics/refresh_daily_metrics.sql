SELECT (last_updated AT TIME ZONE 'UTC')::DATE AS day, pipeline_name,
  count(status) AS total_runs,
  count(*) FILTER (status = 'Succeeded') AS successful_runs,
  count(*) FILTER (status = 'Failed') AS failed_runs,
  coalesce(avg(nullif(duration_ms, 0)), 0) AS average_duration_ms,
  if(total_runs = 0, 0, successful_runs / total_runs * 100) AS success_rate
FROM merged_runs WHERE last_updated IS NOT NULL GROUP BY day, pipeline_name
