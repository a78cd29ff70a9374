WITH failures AS (
  SELECT *, activity_run_end > lag(activity_run_end) OVER in_time + INTERVAL 30 MINUTE AS follows_pause
  FROM attempts WHERE status = 'Failed' AND linked_service_name != '' AND activity_run_end IS NOT NULL
  WINDOW in_time AS (PARTITION BY linked_service_name ORDER BY activity_run_end)
)
SELECT linked_service_name, min(activity_run_end) AS first_failure, max(activity_run_end) AS last_failure,
  count(*) AS failures, count(DISTINCT pipeline_run_id) AS runs_hit
FROM (
  SELECT *,
    count(*) FILTER (follows_pause) OVER (PARTITION BY linked_service_name ORDER BY activity_run_end) AS incident
  FROM failures
)
GROUP BY linked_service_name, incident
