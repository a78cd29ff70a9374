WITH centred AS (
  SELECT run_id, pipeline_name, duration_ms, quantile_disc(duration_ms, 0.5) OVER workflow AS median_ms
  FROM run_history WHERE status = 'Succeeded' AND duration_ms > 0
  WINDOW workflow AS (PARTITION BY pipeline_name)
  QUALIFY count(*) OVER workflow >= 10
)
SELECT *, quantile_disc(abs(duration_ms - median_ms), 0.5) OVER (PARTITION BY pipeline_name) AS deviation_ms
FROM centred QUALIFY duration_ms > median_ms + 5 * deviation_ms
