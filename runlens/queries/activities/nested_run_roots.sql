WITH RECURSIVE parents AS (
  SELECT if(json_type(doc, '$.pipelineRunId') = 'VARCHAR', doc ->> '$.pipelineRunId', NULL) AS run_id,
    min(pipeline_run_id) AS parent_run_id
  FROM (SELECT *, try_cast(output AS JSON) AS doc FROM activity_runs WHERE activity_type = 'ExecutePipeline')
  WHERE run_id != '' GROUP BY run_id
), ancestors AS (
  SELECT run_id, parent_run_id AS ancestor FROM parents
  UNION
  SELECT ancestors.run_id, parent_run_id FROM ancestors JOIN parents ON parents.run_id = ancestor
)
SELECT run_id, parent_run_id, max(ancestor) FILTER (is_root) AS root_run_id,
  if(bool_or(is_root), count(*), NULL) AS depth
FROM parents JOIN (SELECT *, ancestor NOT IN (SELECT run_id FROM parents) AS is_root FROM ancestors) USING (run_id)
GROUP BY run_id, parent_run_id
