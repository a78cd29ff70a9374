WITH retried AS (
  SELECT pipeline_run_id, pipeline_name, activity_name, count(*) AS attempts,
    bool_or(status = 'Succeeded') AS recovered,
    coalesce(sum(duration_ms) FILTER (status = 'Failed' AND duration_ms > 0), 0)::BIGINT AS lost_ms
  FROM attempts GROUP BY ALL HAVING count(*) >= 2
)
SELECT retried.*,
  if(json_type(entry, '$.policy.retry') LIKE '%INT',
     try_cast(entry ->> '$.policy.retry' AS BIGINT), NULL) AS allowed_retries,
  coalesce(attempts > allowed_retries::HUGEINT + 1, false) AS over_policy
FROM retried
LEFT JOIN (SELECT DISTINCT ON (pipeline_name, activity_name) * FROM defined_activities ORDER BY place)
  USING (pipeline_name, activity_name)
