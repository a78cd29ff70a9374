SELECT run_id, poll_id, pipeline_name, status, run_start, run_end, duration_ms, message, last_updated,
  status IN ('InProgress', 'Queued', 'Cancelling') AS is_active
FROM newest_polls
