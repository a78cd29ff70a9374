WITH timeouts AS (
  SELECT pipeline_name, activity_name, entry ->> '$.policy.timeout' AS span
  FROM defined_activities
  QUALIFY row_number() OVER (PARTITION BY pipeline_name, activity_name ORDER BY place) = 1
    AND regexp_full_match(span, '(\d{1,4}\.)?\d\d:\d\d:\d\d')
)
SELECT activity_run_id, pipeline_run_id, pipeline_name, activity_name, status,
  if(status = 'InProgress',
     floor((epoch_us(TIMESTAMPTZ '2024-01-31 00:00:00+00') - epoch_us(activity_run_start)) / 1000)::BIGINT,
     duration_ms) AS elapsed_ms,
  1000 * (coalesce(try_cast(span[:-10] AS BIGINT), 0) * 86400 + try_cast(span[-8:-7] AS BIGINT) * 3600
          + try_cast(span[-5:-4] AS BIGINT) * 60 + try_cast(span[-2:] AS BIGINT)) AS timeout_ms
FROM attempts JOIN timeouts USING (pipeline_name, activity_name)
WHERE elapsed_ms > timeout_ms
