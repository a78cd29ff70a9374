SELECT run_id, pipeline_name, status, run_start, duration_ms, last_updated, poll_id FROM newest_polls
