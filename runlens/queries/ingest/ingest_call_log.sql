SELECT host_name, line_no, logged_at,
  if(json_type(doc, '$.level') = 'VARCHAR', doc ->> '$.level', NULL) AS level,
  if(json_type(doc, '$.message') = 'VARCHAR', doc ->> '$.message', NULL) AS message,
  if(json_type(doc, '$.service') = 'VARCHAR', doc ->> '$.service', NULL) AS service,
  if(json_type(doc, '$.version') = 'VARCHAR', doc ->> '$.version', NULL) AS version,
  type, method, url, status_code,
  try_cast(regexp_extract(doc ->> '$.duration', '^(\d+)ms$', 1) AS BIGINT) AS duration_ms,
  tool_name,
  if(json_type(doc, '$.error') = 'VARCHAR', doc ->> '$.error', NULL) AS error
FROM log_records
