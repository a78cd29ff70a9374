SELECT pipeline_name, first(run_id ORDER BY run_start, run_id) AS first_run_id, min(run_start) AS first_failed_at,
  max(run_start) AS last_failed_at, count(*) AS failures, last(next_start ORDER BY run_start, run_id) AS recovered_at
FROM (
  SELECT *, count(*) FILTER (status = 'Succeeded') OVER in_order AS streak, lead(run_start) OVER in_order AS next_start
  FROM run_history WHERE status IN ('Succeeded', 'Failed') AND run_start IS NOT NULL
  WINDOW in_order AS (PARTITION BY pipeline_name ORDER BY run_start, run_id)
)
WHERE status = 'Failed' GROUP BY pipeline_name, streak
