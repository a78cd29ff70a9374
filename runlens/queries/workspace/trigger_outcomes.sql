SELECT trigger_name, count(DISTINCT trigger_run_id) AS firings,
  count(DISTINCT trigger_run_id) FILTER (firing.status = 'Failed') AS failed_firings,
  count(DISTINCT started) AS started_runs,
  count(DISTINCT started) FILTER (run.status = 'Succeeded') AS successful_runs,
  count(DISTINCT started) FILTER (run.status = 'Failed') AS failed_runs,
  count(DISTINCT started) FILTER (run.status IS NULL) AS unknown_runs
FROM (SELECT *, unnest(list_append(map_values(triggered_pipelines), NULL)) AS started FROM trigger_runs) firing
LEFT JOIN run_history run ON run_id = started
GROUP BY trigger_name
