SELECT run_id, pipeline_name, status, last_updated
FROM newest_polls
WHERE status IN ('InProgress', 'Queued', 'Cancelling')
  AND last_updated < (SELECT max(received_at) FROM run_snapshots) - INTERVAL 1 HOUR
