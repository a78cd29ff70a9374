WITH checked AS (
  SELECT call_id, tool_name,
    CASE WHEN tool_name = 'get_activity_runs' THEN ['pipelineName', 'runId', 'startTime', 'endTime']
         WHEN tool_name IN ('get_pipeline_run', 'cancel_pipeline_run') THEN ['runId']
         WHEN tool_name = 'run_pipeline' THEN ['pipelineName']
         WHEN regexp_matches(tool_name, '^(create|update)_') THEN ['name', 'definition']
         WHEN regexp_matches(tool_name, '^delete_|^get_(pipeline|notebook|sql_script|dataset|linked_service)$')
           THEN ['name']
         ELSE [] END AS required,
    doc
  FROM calls
), gaps AS (
  SELECT *, [key FOR key IN required IF coalesce(json_extract(doc, key)::VARCHAR, 'null') IN ('null', '""')] AS missing
  FROM checked
)
SELECT call_id, tool_name, len(missing) = 0 AS is_valid,
  if(is_valid, NULL, 'Missing required parameters: ' || array_to_string(missing, ', ')) AS problem
FROM gaps
