SELECT DISTINCT ON (change_seq) change_seq, name, changed_at, run_id, run_start, status
FROM artifact_changes LEFT JOIN run_history ON pipeline_name = name AND run_start >= changed_at
WHERE kind = 'pipelines' AND NOT is_delete
ORDER BY run_start, run_id
