SELECT DISTINCT ON (activity_run_id)
  if(json_type(doc, '$.activityRunId') = 'VARCHAR', doc ->> '$.activityRunId', NULL) AS activity_run_id,
  if(json_type(doc, '$.pipelineRunId') = 'VARCHAR', doc ->> '$.pipelineRunId', NULL) AS pipeline_run_id,
  if(json_type(doc, '$.pipelineName') = 'VARCHAR', doc ->> '$.pipelineName', NULL) AS pipeline_name,
  if(json_type(doc, '$.activityName') = 'VARCHAR', doc ->> '$.activityName', NULL) AS activity_name,
  if(json_type(doc, '$.activityType') = 'VARCHAR', doc ->> '$.activityType', NULL) AS activity_type,
  if(json_type(doc, '$.status') = 'VARCHAR', doc ->> '$.status', NULL) AS status,
  if(json_type(doc, '$.linkedServiceName') = 'VARCHAR', doc ->> '$.linkedServiceName', NULL) AS linked_service_name,
  try_cast(regexp_extract(doc ->> '$.activityRunStart', '^\d{4}-.*T.*(Z|[+-]\d\d:\d\d)$') AS TIMESTAMPTZ)
    AS activity_run_start,
  try_cast(regexp_extract(doc ->> '$.activityRunEnd', '^\d{4}-.*T.*(Z|[+-]\d\d:\d\d)$') AS TIMESTAMPTZ)
    AS activity_run_end,
  if(json_type(doc, '$.durationInMs') LIKE '%INT', try_cast(doc ->> '$.durationInMs' AS BIGINT), NULL) AS duration_ms,
  coalesce(array_to_string(list_sort([key FOR key IN json_keys(doc) IF key NOT IN (
    'activityRunId', 'pipelineRunId', 'pipelineName', 'activityName', 'activityType', 'status', 'linkedServiceName',
    'activityRunStart', 'activityRunEnd', 'durationInMs', 'input', 'output', 'error')]), ','), '') AS extra_keys
FROM page_records
WHERE entity = 'activityRuns'
  AND '' NOT IN (activity_run_id, pipeline_run_id, pipeline_name, activity_name, activity_type, status)
ORDER BY page_id DESC, place DESC
