SELECT time_bucket(INTERVAL 5 MINUTE, logged_at, 'UTC') - to_minutes(shift) AS window_start, count(*) AS requests,
  count(*) FILTER (type = 'api_error') AS failed, failed / requests * 100 AS error_rate
FROM (SELECT *, unnest([0, 5, 10]) AS shift FROM log_records)
WHERE type IN ('api_call', 'api_error') AND logged_at IS NOT NULL
GROUP BY window_start
