WITH copies AS (
  SELECT *, try_cast(output AS JSON) AS doc,
    if(json_type(doc, '$.rowsRead') LIKE '%INT', try_cast(doc ->> '$.rowsRead' AS BIGINT), NULL) AS taken,
    if(json_type(doc, '$.rowsCopied') LIKE '%INT', try_cast(doc ->> '$.rowsCopied' AS BIGINT), NULL) AS copied,
    if(json_type(doc, '$.dataWritten') LIKE '%INT', try_cast(doc ->> '$.dataWritten' AS BIGINT), NULL) AS written
  FROM attempts WHERE activity_type = 'Copy' AND status = 'Succeeded' AND activity_run_start IS NOT NULL
)
SELECT pipeline_name, (activity_run_start AT TIME ZONE 'UTC')::DATE AS day, count(*) AS copies,
  coalesce(sum(taken), 0)::BIGINT AS rows_read, coalesce(sum(copied), 0)::BIGINT AS rows_copied,
  coalesce(sum(written), 0)::BIGINT AS bytes_written,
  sum(copied) FILTER (duration_ms > 0) * 1000 / sum(duration_ms) FILTER (duration_ms > 0 AND copied IS NOT NULL)
    AS rows_per_second
FROM copies GROUP BY pipeline_name, day
