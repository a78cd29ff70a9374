SELECT run_id, pipeline_name, status, run_start, duration_ms, last_updated, message,
  row_number() OVER (ORDER BY last_updated DESC, run_id) AS row_no
FROM run_history WHERE status = 'Failed' AND last_updated >= '2024-01-30 00:00:00+00'
