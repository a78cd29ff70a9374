-- The views that the SQL versions of the queries may use besides the exports themselves.
WITH
status_ranks AS (
  FROM (VALUES ('Queued', 1), ('InProgress', 2), ('Cancelling', 3), ('Cancelled', 4), ('Failed', 5), ('Succeeded', 6))
    AS ranks(status, status_rank)
),
polls AS (
  SELECT DISTINCT * FROM run_snapshots LEFT JOIN status_ranks USING (status)
),
newest_polls AS (
  FROM polls
  QUALIFY 1 = row_number() OVER (
    PARTITION BY run_id ORDER BY last_updated DESC NULLS LAST, status_rank DESC NULLS LAST, poll_id DESC)
),
merged_runs AS (
  FROM (FROM polls UNION ALL BY NAME FROM run_history LEFT JOIN status_ranks USING (status))
  QUALIFY 1 = row_number() OVER (
    PARTITION BY run_id ORDER BY last_updated DESC NULLS LAST, status_rank DESC NULLS LAST, poll_id DESC NULLS LAST)
),
attempts AS (
  SELECT DISTINCT *, try_cast(error AS JSON) AS fault,
    if(json_type(fault, '$.errorCode') = 'VARCHAR', fault ->> '$.errorCode', NULL) AS error_code,
    if(json_type(fault, '$.message') = 'VARCHAR', fault ->> '$.message', NULL) AS error_message
  FROM activity_runs
),
definitions AS (
  SELECT *, try_cast(properties AS JSON) AS doc FROM artifacts
),
workflows AS (
  SELECT name AS pipeline_name, doc FROM definitions WHERE kind = 'pipelines'
),
defined_activities AS (
  SELECT pipeline_name, place, entry, entry ->> '$.name' AS activity_name
  FROM workflows, unnest(json_extract(doc, '$.activities[*]')) WITH ORDINALITY AS entries(entry, place)
  WHERE json_type(entry, '$.name') = 'VARCHAR'
),
activity_dependencies AS (
  SELECT DISTINCT pipeline_name, activity_name, wanted ->> '$' AS predecessor
  FROM defined_activities, unnest(json_extract(entry, '$.dependsOn[*].activity')) AS links(wanted)
  WHERE json_type(wanted) = 'VARCHAR'
),
mentions AS (
  SELECT kind, name, target_kind, target ->> '$' AS target_name
  FROM definitions, LATERAL (VALUES
      ('pipelines', json_extract(doc, '$.activities[*].pipeline.referenceName')),
      ('pipelines', json_extract(doc, '$.pipelines[*].pipelineReference.referenceName')),
      ('notebooks', json_extract(doc, '$.activities[*].notebook.referenceName')),
      ('datasets', json_extract(doc, '$.activities[*].inputs[*].referenceName')),
      ('datasets', json_extract(doc, '$.activities[*].outputs[*].referenceName')),
      ('linkedServices', json_extract(doc, '$.activities[*].linkedServiceName.referenceName')),
      ('linkedServices', [json_extract(doc, '$.linkedServiceName.referenceName')]),
      ('integrationRuntimes', [json_extract(doc, '$.connectVia.referenceName')]),
      ('sparkPools', [json_extract(doc, '$.bigDataPool.referenceName')]),
      ('sqlPools', [json_extract(doc, '$.content.currentConnection.poolName')])
    ) AS paths(target_kind, targets), unnest(targets) AS found(target)
  WHERE json_type(target) = 'VARCHAR'
),
last_changes AS (
  FROM artifact_changes QUALIFY 1 = row_number() OVER (PARTITION BY kind, name ORDER BY change_seq DESC)
),
resources AS (
  SELECT *, try_cast(properties AS JSON) AS doc,
    CASE kind
      WHEN 'sparkPools' THEN if(json_type(doc, '$.provisioningState') = 'VARCHAR', doc ->> '$.provisioningState', NULL)
      WHEN 'sqlPools' THEN if(json_type(doc, '$.status') = 'VARCHAR', doc ->> '$.status', NULL)
      WHEN 'integrationRuntimes' THEN if(json_type(doc, '$.state') = 'VARCHAR', doc ->> '$.state', NULL)
    END AS state
  FROM compute_resources
),
page_records AS (
  SELECT entity, page_id, place, doc
  FROM list_pages, unnest(json_extract(try_cast(body AS JSON), '$.value[*]')) WITH ORDINALITY AS records(doc, place)
),
listed_runs AS (
  SELECT DISTINCT ON (run_id) *
  FROM (
    SELECT *,
      if(json_type(doc, '$.runId') = 'VARCHAR', doc ->> '$.runId', NULL) AS run_id,
      if(json_type(doc, '$.pipelineName') = 'VARCHAR', doc ->> '$.pipelineName', NULL) AS pipeline_name,
      if(json_type(doc, '$.status') = 'VARCHAR', doc ->> '$.status', NULL) AS status,
      if(json_type(doc, '$.durationInMs') LIKE '%INT',
         try_cast(doc ->> '$.durationInMs' AS BIGINT), NULL) AS duration_ms,
      try_cast(regexp_extract(doc ->> '$.lastUpdated', '^\d{4}-.*T.*(Z|[+-]\d\d:\d\d)$') AS TIMESTAMPTZ) AS last_updated
    FROM page_records WHERE entity = 'pipelineRuns'
  ) LEFT JOIN status_ranks USING (status)
  WHERE run_id != '' AND pipeline_name != '' AND status != ''
  ORDER BY last_updated DESC NULLS LAST, status_rank DESC NULLS LAST, page_id DESC, place DESC
),
listed_artifacts AS (
  SELECT DISTINCT ON (kind, name) entity AS kind, doc ->> '$.name' AS name,
    if(json_type(doc, '$.id') = 'VARCHAR', doc ->> '$.id', NULL) AS id,
    if(json_type(doc, '$.type') = 'VARCHAR', doc ->> '$.type', NULL) AS type,
    if(json_type(doc, '$.etag') = 'VARCHAR', doc ->> '$.etag', NULL) AS etag,
    nullif((doc -> '$.properties')::VARCHAR, 'null') AS properties
  FROM page_records
  WHERE entity IN ('pipelines', 'notebooks', 'sqlScripts', 'datasets', 'linkedServices')
    AND json_type(doc, '$.name') = 'VARCHAR' AND name != ''
  ORDER BY page_id DESC, place DESC
),
calls AS (
  SELECT *, try_cast(arguments AS JSON) AS doc FROM tool_calls
),
artifact_lookups AS (
  SELECT call_id, kind, doc ->> '$.name' AS name
  FROM calls JOIN (VALUES
      ('get_pipeline', 'pipelines'), ('get_notebook', 'notebooks'), ('get_sql_script', 'sqlScripts'),
      ('get_dataset', 'datasets'), ('get_linked_service', 'linkedServices')
    ) AS tools(tool_name, kind) USING (tool_name)
  WHERE json_type(doc, '$.name') = 'VARCHAR'
),
-- DuckDB accepts NaN and trailing commas, and reads the first of repeated keys unless it goes through a variant.
error_payloads AS (
  SELECT error_id,
    coalesce(json_valid(payload), false) AND NOT regexp_matches(
      regexp_replace(payload, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]') AS is_valid,
    if(is_valid, coalesce(try_cast(payload AS JSON)::VARIANT::JSON, 'null'), NULL) AS doc
  FROM call_errors
),
log_records AS (
  SELECT DISTINCT host_name, line_no, doc,
    try_strptime(regexp_extract(doc ->> '$.timestamp', '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S')
      AT TIME ZONE 'UTC' AS logged_at,
    if(json_type(doc, '$.type') = 'VARCHAR', doc ->> '$.type', NULL) AS type,
    if(json_type(doc, '$.method') = 'VARCHAR', doc ->> '$.method', NULL) AS method,
    if(json_type(doc, '$.url') = 'VARCHAR', doc ->> '$.url', NULL) AS url,
    if(json_type(doc, '$.statusCode') LIKE '%INT', try_cast(doc ->> '$.statusCode' AS BIGINT), NULL) AS status_code,
    if(json_type(doc, '$.toolName') = 'VARCHAR', doc ->> '$.toolName', NULL) AS tool_name
  FROM (SELECT *, try_cast(line AS JSON) AS doc FROM log_lines WHERE file_name = 'combined.log')
  WHERE json_type(doc) = 'OBJECT'
)
