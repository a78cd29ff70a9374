SELECT call_id, activity_run_id, pipeline_run_id, activity_name, activity_type, status, activity_run_start, duration_ms
FROM calls JOIN attempts ON pipeline_run_id = (doc ->> '$.runId')
WHERE tool_name = 'get_activity_runs' AND json_type(doc, '$.runId') = 'VARCHAR'
  AND activity_run_start
    >= try_cast(regexp_extract(doc ->> '$.startTime', '^\d{4}-.*T.*(Z|[+-]\d\d:\d\d)$') AS TIMESTAMPTZ)
  AND activity_run_start
    < try_cast(regexp_extract(doc ->> '$.endTime', '^\d{4}-.*T.*(Z|[+-]\d\d:\d\d)$') AS TIMESTAMPTZ)
