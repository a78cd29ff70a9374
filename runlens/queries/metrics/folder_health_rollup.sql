WITH filed AS (
  SELECT status, duration_ms,
    coalesce(if(json_type(doc, '$.folder.name') = 'VARCHAR', doc ->> '$.folder.name', NULL), '') AS folder,
    regexp_extract_all(folder, '[^/]+') AS pieces
  FROM run_history LEFT JOIN workflows USING (pipeline_name)
)
SELECT concat('/', array_to_string(pieces[:depth], '/')) AS path,
  count(status) AS total_runs,
  count(*) FILTER (status = 'Succeeded') AS successful_runs,
  count(*) FILTER (status = 'Failed') AS failed_runs,
  coalesce(avg(nullif(duration_ms, 0)), 0) AS average_duration_ms,
  if(total_runs = 0, 0, successful_runs / total_runs * 100) AS success_rate
FROM filed, unnest(range(len(pieces) + 1)) AS depths(depth)
GROUP BY path
