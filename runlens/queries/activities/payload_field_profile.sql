WITH fields AS (
  SELECT activity_type, activity_run_start, payload, unnest(json_keys(try_cast(text AS JSON))) AS field,
    lower(unnest(json_type(try_cast(text AS JSON), '$.*'))) AS type
  FROM attempts UNPIVOT (text FOR payload IN (input, output, error, raw))
)
SELECT activity_type, payload, field,
  CASE WHEN type = 'varchar' THEN 'string' WHEN type IN ('bigint', 'ubigint', 'double') THEN 'number' ELSE type END
    AS json_type,
  count(*) AS attempts, min(activity_run_start) AS first_seen, max(activity_run_start) AS last_seen
FROM fields GROUP BY ALL
