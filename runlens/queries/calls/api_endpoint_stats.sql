WITH requests AS (
  SELECT *, string_split(split_part(url, '?', 1), '/') AS pieces,
    try_cast(regexp_extract(doc ->> '$.duration', '^(\d{1,18})ms$', 1) AS BIGINT) AS duration_ms
  FROM log_records WHERE type IN ('api_call', 'api_error') AND method IS NOT NULL AND url IS NOT NULL
)
SELECT method, array_to_string([if(place = 3, '*', piece) FOR piece, place IN pieces], '/') AS endpoint,
  count(*) AS requests, count(*) FILTER (type = 'api_error') AS failed,
  count(*) FILTER (status_code = 429) AS throttled, avg(duration_ms) AS average_ms, max(duration_ms) AS max_ms
FROM requests GROUP BY ALL
