WITH notebooks AS (
  SELECT name AS notebook, doc -> '$.sessionProperties' AS sizes,
    if(json_type(doc, '$.bigDataPool.referenceName') = 'VARCHAR',
       doc ->> '$.bigDataPool.referenceName', NULL) AS pool_name,
    if(json_type(sizes, '$.driverCores') LIKE '%INT', try_cast(sizes ->> '$.driverCores' AS BIGINT), NULL)
    + if(json_type(sizes, '$.executorCores') LIKE '%INT', try_cast(sizes ->> '$.executorCores' AS BIGINT), NULL)
    * if(json_type(sizes, '$.numExecutors') LIKE '%INT', try_cast(sizes ->> '$.numExecutors' AS BIGINT), NULL) AS cores
  FROM definitions WHERE kind = 'notebooks'
), sessions AS (
  SELECT try_cast(input AS JSON) AS doc, if(json_type(doc, '$.notebook') = 'VARCHAR',
     doc ->> '$.notebook', NULL) AS notebook,
    epoch_us(activity_run_start) AS since, epoch_us(activity_run_end) AS stop
  FROM attempts WHERE activity_type = 'Notebook' AND activity_run_end > activity_run_start
), shares AS (
  SELECT *, least(stop, hour + 3600000000) - greatest(since, hour) AS busy
  FROM sessions, unnest(range(since - since % 3600000000, stop, 3600000000)) AS hours(hour)
)
SELECT pool_name, make_timestamptz(hour) AS hour_start, count(*) AS attempts, sum(busy) / 1e6 AS busy_seconds,
  sum(busy::HUGEINT * coalesce(cores, 0)) / 1e6 AS core_seconds
FROM shares LEFT JOIN notebooks USING (notebook) GROUP BY ALL
