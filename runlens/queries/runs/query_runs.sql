SELECT run_id, pipeline_name, status, run_start, duration_ms, last_updated, message,
  row_number() OVER (ORDER BY status, duration_ms DESC NULLS LAST, run_id) AS row_no
FROM run_history
WHERE is_latest AND status IN ('Failed', 'Cancelled', 'Succeeded')
  AND pipeline_name NOT IN ('pl_core_ingest', 'pl_core_notify') AND message IS DISTINCT FROM 'Stopped on request'
  AND last_updated >= '2024-01-08 00:00:00+00' AND last_updated < '2024-01-29 00:00:00+00'
