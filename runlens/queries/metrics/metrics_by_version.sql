WITH versioned AS (
  SELECT DISTINCT ON (run_id) *
  FROM run_history LEFT JOIN artifact_changes ON kind = 'pipelines' AND name = pipeline_name AND changed_at <= run_start
  WHERE run_start IS NOT NULL
  ORDER BY change_seq DESC
)
SELECT pipeline_name, change_seq, coalesce(is_delete, false) AS was_deleted,
  count(status) AS total_runs,
  count(*) FILTER (status = 'Succeeded') AS successful_runs,
  count(*) FILTER (status = 'Failed') AS failed_runs,
  coalesce(avg(nullif(duration_ms, 0)), 0) AS average_duration_ms,
  if(total_runs = 0, 0, successful_runs / total_runs * 100) AS success_rate
FROM versioned GROUP BY pipeline_name, change_seq, is_delete
