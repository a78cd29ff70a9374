SELECT run_id, pipeline_name, status, run_start, duration_ms, last_updated
FROM run_history WHERE last_updated >= '2024-01-08 00:00:00+00' AND last_updated < '2024-01-15 00:00:00+00'
