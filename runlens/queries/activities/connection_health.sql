SELECT linked_service_name, (activity_run_start AT TIME ZONE 'UTC')::DATE AS day, count(*) AS attempts,
  count(*) FILTER (status = 'Succeeded') AS succeeded, count(*) FILTER (status = 'Failed') AS failed,
  if(failed = 0, 0, failed / (succeeded + failed) * 100) AS failure_rate,
  count(DISTINCT pipeline_run_id) FILTER (status = 'Failed') AS runs_hit,
  count(DISTINCT pipeline_name) FILTER (status = 'Failed') AS workflows_hit
FROM attempts WHERE linked_service_name != '' AND activity_run_start IS NOT NULL
GROUP BY linked_service_name, day
