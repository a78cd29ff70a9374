WITH RECURSIVE results AS (
  SELECT pipeline_run_id AS run_id, activity_name, bool_or(status = 'Succeeded') AS succeeded,
    sum(duration_ms) FILTER (status = 'Succeeded' AND duration_ms > 0) AS duration_ms
  FROM attempts WHERE status IN ('Failed', 'Succeeded') GROUP BY ALL
), steps AS (
  FROM (SELECT run_id, pipeline_name FROM run_history WHERE status = 'Failed' AND is_latest IS NOT FALSE)
  LEFT JOIN (SELECT DISTINCT pipeline_name, activity_name FROM defined_activities) USING (pipeline_name)
  LEFT JOIN results USING (run_id, activity_name)
), repeated AS (
  SELECT run_id, pipeline_name, activity_name, true AS is_repeated FROM steps WHERE NOT succeeded
  UNION
  SELECT run_id, link.pipeline_name, link.activity_name, true
  FROM repeated JOIN activity_dependencies AS link
    ON link.pipeline_name = repeated.pipeline_name AND link.predecessor = repeated.activity_name
)
SELECT run_id, pipeline_name, activity_name,
  CASE WHEN activity_name IS NULL THEN 'no_definition'
       WHEN NOT succeeded THEN 'restart'
       WHEN is_repeated THEN 'downstream'
       WHEN succeeded THEN 'reuse'
       ELSE 'no_result' END AS action,
  if(action = 'reuse', coalesce(duration_ms, 0), 0)::BIGINT AS saved_ms
FROM steps LEFT JOIN repeated USING (run_id, pipeline_name, activity_name)
