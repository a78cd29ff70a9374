SELECT kind, name, id
FROM artifacts
WHERE kind IN ('pipelines', 'notebooks', 'datasets', 'linkedServices')
  AND (kind, name) NOT IN (SELECT (target_kind, target_name) AS target FROM mentions WHERE target != (kind, name))
  AND NOT (kind = 'pipelines' AND EXISTS (FROM run_history WHERE pipeline_name = name))
  AND NOT (kind = 'linkedServices' AND EXISTS (FROM activity_runs WHERE linked_service_name = name))
