WITH causes AS (
  SELECT DISTINCT ON (pipeline_run_id) pipeline_run_id AS run_id, activity_name, error_code
  FROM attempts ANTI JOIN (FROM attempts WHERE status = 'Succeeded') USING (pipeline_run_id, activity_name)
  WHERE status = 'Failed'
  ORDER BY activity_run_start NULLS LAST, activity_run_id
)
SELECT pipeline_name, activity_name, error_code, count(*) AS failed_runs
FROM run_history LEFT JOIN causes USING (run_id) WHERE status = 'Failed' GROUP BY ALL
