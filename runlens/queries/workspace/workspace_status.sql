SELECT 'pipelineRuns' AS entity, status AS state, count(*) AS item_count FROM run_history GROUP BY status
UNION ALL
SELECT 'triggerRuns', status, count(DISTINCT trigger_run_id) FROM trigger_runs GROUP BY status
UNION ALL
SELECT kind, state, count(*) FROM resources GROUP BY kind, state
