SELECT run_id, pipeline_name, status, run_start, duration_ms, last_updated
FROM run_history WHERE status NOT IN ('Succeeded', 'Failed', 'Cancelled')
