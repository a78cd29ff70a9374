SELECT call_id, run_id, pipeline_name, status, run_start, duration_ms, last_updated, run_end, message
FROM calls JOIN run_history ON run_id = (doc ->> '$.runId')
WHERE tool_name = 'get_pipeline_run' AND json_type(doc, '$.runId') = 'VARCHAR'
