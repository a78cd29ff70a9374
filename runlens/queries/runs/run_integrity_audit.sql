WITH finished AS (FROM run_history WHERE status IN ('Succeeded', 'Failed', 'Cancelled'))
SELECT run_id, 'ends_before_start' AS issue FROM run_history WHERE run_end < run_start
UNION
SELECT run_id, 'duration_mismatch' FROM run_history
WHERE abs(duration_ms::HUGEINT * 1000 - (epoch_us(run_end) - epoch_us(run_start))) > 1000000
UNION
SELECT run_id, 'missing_time' FROM finished WHERE run_start IS NULL OR run_end IS NULL OR last_updated IS NULL
UNION
SELECT run_id, 'no_activities' FROM finished WHERE run_id NOT IN (SELECT pipeline_run_id FROM activity_runs)
UNION
SELECT run_id, 'open_activity' FROM finished
WHERE run_id IN (SELECT pipeline_run_id FROM activity_runs WHERE status = 'InProgress')
UNION
SELECT run_id, 'name_mismatch' FROM run_history run JOIN activity_runs attempt ON run_id = pipeline_run_id
WHERE run.pipeline_name != attempt.pipeline_name
UNION
SELECT pipeline_run_id, 'unknown_run' FROM activity_runs WHERE pipeline_run_id NOT IN (SELECT run_id FROM run_history)
