SELECT run_group_id, first(pipeline_name ORDER BY run_start NULLS LAST, run_id) AS pipeline_name, count(*) AS runs,
  first(status ORDER BY run_start NULLS LAST, run_id) AS first_status,
  last(run_id ORDER BY run_start NULLS LAST, run_id) AS final_run_id,
  last(status ORDER BY run_start NULLS LAST, run_id) AS final_status,
  coalesce(sum(duration_ms) FILTER (duration_ms > 0), 0)::BIGINT AS total_duration_ms,
  coalesce(list(run_id) FILTER (is_latest) = [final_run_id], false) AS flag_agrees
FROM run_history WHERE run_group_id != '' GROUP BY run_group_id HAVING runs >= 2
