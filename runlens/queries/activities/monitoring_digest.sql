SELECT if(run.status = 'Failed', 'failed', 'active') AS section, run_id, run.pipeline_name, run.status AS run_status,
  last_updated, message, activity_run_id, activity_name, attempts.status AS activity_status, activity_run_start
FROM run_history run LEFT JOIN attempts ON pipeline_run_id = run_id AND run.status = 'Failed'
WHERE run.status IN ('InProgress', 'Queued', 'Cancelling')
  OR run.status = 'Failed' AND last_updated >= '2024-01-30 00:00:00+00'
