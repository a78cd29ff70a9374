WITH present AS (
  SELECT name AS trigger_name, changed_at, NOT is_delete AS is_defined,
    if(is_defined AND json_valid(properties), properties::JSON, NULL) AS doc,
    if(json_type(doc, '$.runtimeState') = 'VARCHAR', doc ->> '$.runtimeState', NULL) AS runtime_state
  FROM (FROM artifact_changes UNION ALL BY NAME SELECT *, false AS is_delete FROM artifacts)
  WHERE kind = 'triggers' QUALIFY row_number() OVER (PARTITION BY name ORDER BY change_seq DESC NULLS LAST) = 1
), counted AS (
  SELECT trigger_runs.* FROM trigger_runs LEFT JOIN present USING (trigger_name)
  WHERE trigger_run_timestamp >= coalesce(changed_at, TIMESTAMPTZ '2024-01-01 00:00:00Z')
)
SELECT trigger_name,
  CASE WHEN count(trigger_run_id) = 0 THEN if(runtime_state = 'Started', 'never_fired', NULL)
       WHEN is_defined IS NOT TRUE THEN 'undefined'
       WHEN runtime_state IN ('Stopped', 'Disabled') THEN 'fired_while_off' END AS issue,
  runtime_state, count(DISTINCT trigger_run_id) AS firings, max(trigger_run_timestamp) AS last_fired_at
FROM present FULL JOIN counted USING (trigger_name)
GROUP BY trigger_name, is_defined, runtime_state HAVING issue IS NOT NULL
