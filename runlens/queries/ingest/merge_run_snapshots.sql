SELECT run_id, run_group_id, pipeline_name, status, run_start, run_end, duration_ms, message, last_updated, is_latest,
  poll_id,
  CASE WHEN poll_id IS NULL THEN 'kept'
       WHEN run_id IN (SELECT run_id FROM run_history) THEN 'updated'
       ELSE 'inserted' END AS action
FROM merged_runs
