WITH spans AS (
  SELECT run_id, pipeline_name, run_start,
    coalesce(run_end, if(status IN ('InProgress', 'Cancelling'), TIMESTAMPTZ '2024-01-31 00:00:00+00', NULL)) AS stop
  FROM run_history WHERE stop > run_start
), peaks AS (
  SELECT DISTINCT ON (one.pipeline_name) one.pipeline_name, count(*) AS peak_runs, one.run_start AS peak_at
  FROM spans one JOIN spans other
    ON one.pipeline_name = other.pipeline_name AND other.run_start <= one.run_start AND one.run_start < other.stop
  GROUP BY one.pipeline_name, one.run_id, one.run_start
  ORDER BY peak_runs DESC, peak_at
)
SELECT pipeline_name, peak_runs, peak_at,
  if(json_type(doc, '$.concurrency') LIKE '%INT',
     try_cast(doc ->> '$.concurrency' AS BIGINT), NULL) AS concurrency_limit,
  coalesce(peak_runs > concurrency_limit, false) AS over_limit
FROM peaks LEFT JOIN workflows USING (pipeline_name)
