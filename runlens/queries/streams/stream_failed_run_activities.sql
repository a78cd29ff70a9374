SELECT activity_run_id, pipeline_run_id AS run_id, pipeline_name, activity_name, linked_service_name,
  activity_run_start, error_code
FROM attempts
WHERE status = 'Failed' AND pipeline_run_id IN (SELECT run_id FROM run_snapshots WHERE status = 'Failed')
