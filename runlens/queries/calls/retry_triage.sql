SELECT error_id,
  CASE WHEN attempt NOT IN (0, 1, 2) THEN 'exhausted'
       WHEN error_class = 'api' AND status_code BETWEEN 400 AND 499 THEN 'client_error'
       ELSE 'retry' END AS decision,
  if(decision = 'retry', [1000, 2000, 4000][attempt + 1], NULL)::BIGINT AS delay_ms,
  occurred_at + to_milliseconds(delay_ms) AS retry_at
FROM call_errors
