SELECT host_name, line_no, tool_name,
  CASE lead(type) OVER in_order WHEN 'tool_result' THEN 'ok' WHEN 'tool_error' THEN 'error' ELSE 'unknown' END
    AS outcome,
  if(outcome != 'unknown', lead(line_no) OVER in_order, NULL) AS end_line_no,
  if(outcome != 'unknown', epoch(lead(logged_at) OVER in_order) - epoch(logged_at), NULL)::BIGINT AS seconds
FROM log_records WHERE type IN ('tool_call', 'tool_result', 'tool_error') AND tool_name IS NOT NULL
WINDOW in_order AS (PARTITION BY host_name, tool_name ORDER BY line_no)
QUALIFY type = 'tool_call'
