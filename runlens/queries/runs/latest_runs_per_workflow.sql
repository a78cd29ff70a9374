SELECT run_id, pipeline_name, status, run_start, duration_ms, last_updated,
  row_number() OVER (PARTITION BY pipeline_name ORDER BY run_start DESC NULLS LAST, run_id) AS row_no
FROM run_history QUALIFY row_no <= 10
