WITH limits AS (
  SELECT pipeline_name, doc ->> '$.policy.elapsedTimeMetric.duration' AS span
  FROM workflows WHERE regexp_full_match(span, '(\d{1,4}\.)?\d\d:\d\d:\d\d')
)
SELECT run_id, pipeline_name, status,
  if(status IN ('InProgress', 'Cancelling'),
     floor((epoch_us(TIMESTAMPTZ '2024-01-31 00:00:00+00') - epoch_us(run_start)) / 1000)::BIGINT,
     duration_ms) AS elapsed_ms,
  1000 * (coalesce(try_cast(span[:-10] AS BIGINT), 0) * 86400 + try_cast(span[-8:-7] AS BIGINT) * 3600
          + try_cast(span[-5:-4] AS BIGINT) * 60 + try_cast(span[-2:] AS BIGINT)) AS limit_ms
FROM run_history JOIN limits USING (pipeline_name)
WHERE elapsed_ms > limit_ms
