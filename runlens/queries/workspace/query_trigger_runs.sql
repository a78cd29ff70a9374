SELECT DISTINCT trigger_run_id, trigger_name, trigger_type, trigger_run_timestamp, status, message,
  coalesce(cardinality(triggered_pipelines), 0)::BIGINT AS started_count
FROM trigger_runs
WHERE status != 'Succeeded' AND trigger_name != 'tr_core_arrival'
  AND trigger_run_timestamp >= '2024-01-03 00:00:00+00' AND trigger_run_timestamp < '2024-01-30 00:00:00+00'
