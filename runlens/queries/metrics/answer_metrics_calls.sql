WITH requests AS (
  SELECT call_id, called_at,
    nullif(if(json_type(doc, '$.pipelineName') = 'VARCHAR', doc ->> '$.pipelineName', NULL), '') AS wanted,
    if(json_type(doc, '$.days') LIKE '%INT', try_cast(doc ->> '$.days' AS BIGINT), NULL) AS asked_days
  FROM calls WHERE tool_name = 'get_pipeline_metrics'
)
SELECT call_id,
  count(status) AS total_runs,
  count(*) FILTER (status = 'Succeeded') AS successful_runs,
  count(*) FILTER (status = 'Failed') AS failed_runs,
  coalesce(avg(nullif(duration_ms, 0)), 0) AS average_duration_ms,
  if(total_runs = 0, 0, successful_runs / total_runs * 100) AS success_rate
FROM requests LEFT JOIN run_history
  ON coalesce(wanted, pipeline_name) = pipeline_name
  AND epoch_us(last_updated) >= epoch_us(called_at) - if(asked_days BETWEEN 0 AND 36500, asked_days, 7) * 86400000000
GROUP BY call_id
