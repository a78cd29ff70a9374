WITH catalog AS (
  SELECT DISTINCT ON (kind, name) * FROM definitions ORDER BY id
), stored AS (
  (SELECT DISTINCT ON (kind, name) kind, name, state, true AS is_stored FROM resources ORDER BY id)
  UNION ALL
  SELECT kind, name, if(json_type(doc, '$.runtimeState') = 'VARCHAR', doc ->> '$.runtimeState', NULL), true
  FROM catalog WHERE kind = 'triggers'
), notebook_attempts AS (
  SELECT *, given ->> '$.notebook' AS notebook
  FROM (SELECT *, try_cast(input AS JSON) AS given FROM attempts WHERE activity_type = 'Notebook')
  WHERE json_type(given, '$.notebook') = 'VARCHAR'
), uses AS (
  SELECT DISTINCT ON (trigger_run_id) 'triggers' AS kind, trigger_name AS name, status, trigger_run_timestamp AS used_at
  FROM trigger_runs
  UNION ALL
  SELECT 'integrationRuntimes', doc ->> '$.connectVia.referenceName', status, activity_run_start
  FROM attempts JOIN catalog ON kind = 'linkedServices' AND name = linked_service_name
  WHERE json_type(doc, '$.connectVia.referenceName') = 'VARCHAR'
  UNION ALL
  SELECT 'sparkPools', doc ->> '$.bigDataPool.referenceName', status, activity_run_start
  FROM notebook_attempts JOIN catalog ON kind = 'notebooks' AND name = notebook
  WHERE json_type(doc, '$.bigDataPool.referenceName') = 'VARCHAR'
), used AS (
  SELECT kind, name, count_if(is_recent) AS recent, count_if(is_recent AND status = 'Failed') AS failed,
    max(used_at) AS last_used_at
  FROM (SELECT *, used_at >= TIMESTAMPTZ '2024-01-24 00:00:00+00' AS is_recent FROM uses) GROUP BY ALL
)
SELECT kind, name, coalesce(is_stored, false) AS is_stored, state,
  if(kind = 'sqlPools', NULL, coalesce(recent, 0))::BIGINT AS recent_uses,
  if(kind = 'sqlPools', NULL, coalesce(failed, 0))::BIGINT AS recent_failures,
  last_used_at
FROM stored FULL JOIN used USING (kind, name)
