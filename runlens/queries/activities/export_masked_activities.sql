WITH flags AS (
  SELECT pipeline_name, activity_name,
    count(*) FILTER ((entry -> '$.policy.secureInput')::VARCHAR = 'true') AS secure_inputs,
    count(*) FILTER ((entry -> '$.policy.secureOutput')::VARCHAR = 'true') AS secure_outputs
  FROM defined_activities GROUP BY ALL
)
SELECT activity_run_id, pipeline_run_id, activity_name, status,
  if(input IS NULL OR secure_inputs = 0, input, '[hidden]') AS input,
  if(output IS NULL OR secure_outputs = 0, output, '[hidden]') AS output
FROM attempts LEFT JOIN flags USING (pipeline_name, activity_name)
