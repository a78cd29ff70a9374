-- A path with more nodes than the graph has must contain a cycle.
WITH RECURSIVE weights AS (
  SELECT pipeline_run_id, pipeline_name, activity_name,
    coalesce(sum(duration_ms) FILTER (duration_ms > 0), 0)::BIGINT AS weight,
    count(*) OVER (PARTITION BY pipeline_run_id, pipeline_name) AS size
  FROM (SELECT DISTINCT pipeline_run_id, pipeline_name FROM attempts)
  JOIN (SELECT DISTINCT pipeline_name, activity_name FROM defined_activities) USING (pipeline_name)
  LEFT JOIN attempts USING (pipeline_run_id, pipeline_name, activity_name)
  GROUP BY pipeline_run_id, pipeline_name, activity_name
), paths AS (
  SELECT *, 1 AS nodes FROM weights
  UNION
  SELECT next.* REPLACE (paths.weight + next.weight AS weight), nodes + 1
  FROM paths
  JOIN activity_dependencies link ON link.pipeline_name = paths.pipeline_name AND link.predecessor = paths.activity_name
  JOIN weights next ON next.pipeline_run_id = paths.pipeline_run_id AND next.pipeline_name = link.pipeline_name
    AND next.activity_name = link.activity_name
  WHERE nodes <= paths.size
)
SELECT pipeline_run_id, pipeline_name, sum(weight) FILTER (nodes = 1)::BIGINT AS total_ms, max(weight) AS critical_ms
FROM paths GROUP BY pipeline_run_id, pipeline_name HAVING max(nodes) <= max(size)
