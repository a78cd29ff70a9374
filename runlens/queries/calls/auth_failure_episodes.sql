SELECT host_name, min(line_no) AS first_line_no, first(logged_at ORDER BY line_no) AS started_at, count(*) AS failures,
  count(*) FILTER (next_type = 'auth_success') > 0 AS recovered, last(next_time ORDER BY line_no) AS recovered_at
FROM (
  SELECT *, count(*) FILTER (type = 'auth_success') OVER in_order AS episode,
    lead(type) OVER in_order AS next_type, lead(logged_at) OVER in_order AS next_time
  FROM log_records WHERE type IN ('auth_error', 'auth_success')
  WINDOW in_order AS (PARTITION BY host_name ORDER BY line_no)
)
WHERE type = 'auth_error' GROUP BY host_name, episode
