WITH services AS (
  SELECT name,
    if(json_type(doc, '$.type') = 'VARCHAR', doc ->> '$.type', NULL) AS service_type,
    if(json_type(doc, '$.connectVia.referenceName') = 'VARCHAR',
       doc ->> '$.connectVia.referenceName', NULL) AS runtime_name
  FROM definitions WHERE kind = 'linkedServices'
)
SELECT activity_run_id, pipeline_run_id, activity_name, error_code, linked_service_name,
  services.name IS NOT NULL AS service_found, service_type, runtime_name, state AS runtime_state
FROM attempts
LEFT JOIN services ON services.name = linked_service_name
LEFT JOIN resources ON resources.kind = 'integrationRuntimes' AND resources.name = runtime_name
WHERE status = 'Failed'
