WITH requirements(entity, required) AS (
  SELECT 'pipelineRuns', ['runId', 'pipelineName', 'status']
  UNION ALL
  SELECT 'activityRuns', ['activityRunId', 'pipelineRunId', 'pipelineName', 'activityName', 'activityType', 'status']
  UNION ALL
  SELECT unnest(['pipelines', 'notebooks', 'sqlScripts', 'datasets', 'linkedServices']), ['name']
), verdicts AS (
  SELECT entity, 'missing required fields: ' || nullif(array_to_string(
    [key FOR key IN required IF coalesce(json_extract(doc, key)::VARCHAR, '') NOT LIKE '"_%"'], ', '), '') AS problem
  FROM page_records JOIN requirements USING (entity)
  UNION ALL
  SELECT entity, CASE WHEN regexp_full_match(coalesce(body, ''), '\s*') THEN 'empty body'
                      WHEN NOT json_valid(body) THEN 'invalid JSON' ELSE 'no value array' END
  FROM list_pages JOIN requirements USING (entity)
  WHERE json_type(try_cast(body AS JSON), '$.value') IS DISTINCT FROM 'ARRAY'
)
SELECT entity, problem, count(*) AS items FROM verdicts GROUP BY ALL
