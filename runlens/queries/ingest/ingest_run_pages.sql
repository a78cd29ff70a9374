SELECT run_id,
  if(json_type(doc, '$.runGroupId') = 'VARCHAR', doc ->> '$.runGroupId', NULL) AS run_group_id,
  pipeline_name, status,
  try_cast(regexp_extract(doc ->> '$.runStart', '^\d{4}-.*T.*(Z|[+-]\d\d:\d\d)$') AS TIMESTAMPTZ) AS run_start,
  try_cast(regexp_extract(doc ->> '$.runEnd', '^\d{4}-.*T.*(Z|[+-]\d\d:\d\d)$') AS TIMESTAMPTZ) AS run_end,
  duration_ms,
  if(json_type(doc, '$.message') = 'VARCHAR', doc ->> '$.message', NULL) AS message,
  last_updated,
  if(json_type(doc, '$.isLatest') = 'BOOLEAN', (doc ->> '$.isLatest') = 'true', NULL) AS is_latest,
  if(json_type(doc, '$.parameters') = 'OBJECT', doc ->> '$.parameters', NULL) AS parameters
FROM listed_runs
