WITH dated AS (SELECT *, (last_updated AT TIME ZONE 'UTC')::DATE AS run_day FROM run_history)
SELECT pipeline_name, day,
  count(status) AS total_runs,
  count(*) FILTER (status = 'Succeeded') AS successful_runs,
  count(*) FILTER (status = 'Failed') AS failed_runs,
  coalesce(avg(nullif(duration_ms, 0)), 0) AS average_duration_ms,
  if(total_runs = 0, 0, successful_runs / total_runs * 100) AS success_rate
FROM (SELECT DISTINCT pipeline_name, run_day AS day FROM dated) JOIN dated USING (pipeline_name)
WHERE run_day BETWEEN day - 6 AND day
GROUP BY pipeline_name, day
