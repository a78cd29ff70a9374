WITH judged AS (
  SELECT *, attempt IN (0, 1, 2) AND NOT (error_class = 'api' AND coalesce(status_code, 0) BETWEEN 400 AND 499)
    AS retried
  FROM call_errors
)
SELECT tool_name, count(DISTINCT call_id) AS calls, count(*) FILTER (error_id IS NULL) AS clean,
  count(DISTINCT call_id) FILTER (error_id IS NOT NULL) - count(DISTINCT call_id) FILTER (NOT retried) AS recovered,
  count(DISTINCT call_id) FILTER (NOT retried) AS given_up,
  sum(if(retried, [1000, 2000, 4000][attempt + 1], 0))::BIGINT AS backoff_ms
FROM tool_calls LEFT JOIN judged USING (call_id) GROUP BY tool_name
