WITH RECURSIVE outcomes AS (
  SELECT pipeline_run_id, pipeline_name, activity_name, bool_and(status = 'Skipped') AS skipped,
    bool_or(status = 'Failed') AND NOT bool_or(status = 'Succeeded') AS failed,
    count(*) OVER (PARTITION BY pipeline_run_id, pipeline_name) AS size
  FROM attempts GROUP BY pipeline_run_id, pipeline_name, activity_name
), upstream AS (
  SELECT *, activity_name AS origin, 0::BIGINT AS hops FROM outcomes WHERE skipped
  UNION
  SELECT next.*, origin, hops + 1
  FROM upstream
  JOIN activity_dependencies link USING (pipeline_name, activity_name)
  JOIN outcomes next ON next.pipeline_run_id = upstream.pipeline_run_id AND next.pipeline_name = link.pipeline_name
    AND next.activity_name = link.predecessor
  WHERE upstream.skipped AND hops < upstream.size
)
SELECT pipeline_run_id, pipeline_name, origin AS activity_name,
  first(upstream.activity_name ORDER BY hops, upstream.activity_name) FILTER (failed) AS cause_activity,
  min(hops) FILTER (failed) AS hops
FROM upstream GROUP BY pipeline_run_id, pipeline_name, origin
