-- A path with as many edges as the graph has nodes must contain a cycle.
WITH RECURSIVE nodes AS (
  SELECT pipeline_name, activity_name, count(*) OVER (PARTITION BY pipeline_name) AS size
  FROM defined_activities GROUP BY pipeline_name, activity_name
), paths AS (
  SELECT *, 0::BIGINT AS edges FROM nodes
  UNION
  SELECT link.pipeline_name, link.activity_name, size, edges + 1
  FROM paths JOIN activity_dependencies link
    ON link.pipeline_name = paths.pipeline_name AND link.predecessor = paths.activity_name
  WHERE edges < size
), dangling AS (
  FROM activity_dependencies link
  ANTI JOIN nodes ON nodes.pipeline_name = link.pipeline_name AND nodes.activity_name = link.predecessor
)
SELECT pipeline_name, activity_name, nullif(max(edges), max(size)) AS level,
  count(DISTINCT predecessor) AS unknown_dependencies
FROM paths LEFT JOIN dangling USING (pipeline_name, activity_name) GROUP BY ALL
