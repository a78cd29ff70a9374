WITH firings AS (
  SELECT DISTINCT ON (run_id) run_id, trigger_run_id, trigger_name
  FROM trigger_runs, unnest(map_values(triggered_pipelines)) AS started(run_id)
  ORDER BY trigger_run_id
), parents AS (
  SELECT report ->> '$.pipelineRunId' AS run_id, min(pipeline_run_id) AS parent_run_id
  FROM (SELECT *, try_cast(output AS JSON) AS report FROM attempts WHERE activity_type = 'ExecutePipeline')
  WHERE json_type(report, '$.pipelineRunId') = 'VARCHAR'
  GROUP BY ALL
), progress AS (
  SELECT pipeline_run_id AS run_id, count(*) AS tried, count_if(status = 'Failed') AS failed,
    first({'name': activity_name, 'status': status} ORDER BY activity_run_start DESC NULLS LAST, activity_run_id)
      AS step
  FROM attempts GROUP BY ALL
)
SELECT run_id, pipeline_name, status, last_updated,
  CASE WHEN trigger_run_id IS NOT NULL THEN 'trigger'
       WHEN parent_run_id IS NOT NULL THEN 'parent'
       WHEN run_group_id != '' AND run_start > min(run_start) OVER (PARTITION BY run_group_id) THEN 'rerun'
       ELSE 'unknown' END AS origin,
  trigger_run_id, trigger_name, parent_run_id,
  coalesce(tried, 0) AS attempts, coalesce(failed, 0)::BIGINT AS failed_attempts,
  step.name AS last_activity_name, step.status AS last_activity_status
FROM run_history LEFT JOIN firings USING (run_id) LEFT JOIN parents USING (run_id) LEFT JOIN progress USING (run_id)
