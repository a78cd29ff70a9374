WITH pairs AS (
  SELECT name, artifacts.properties AS earlier, last_changes.properties AS later
  FROM artifacts JOIN last_changes USING (kind, name) WHERE kind = 'datasets' AND NOT is_delete
), declared AS (
  SELECT DISTINCT ON (name, side, column_name) name, side, entry ->> '$.name' AS column_name,
    if(json_type(entry, '$.type') = 'VARCHAR', entry ->> '$.type', NULL) AS type
  FROM (FROM pairs UNPIVOT (text FOR side IN (earlier, later))),
    unnest(json_extract(try_cast(text AS JSON), '$.structure[*]')) WITH ORDINALITY AS entries(entry, place)
  WHERE json_type(entry, '$.name') = 'VARCHAR'
  ORDER BY place
)
SELECT name, column_name,
  CASE WHEN earlier.side IS NULL THEN 'added' WHEN later.side IS NULL THEN 'dropped' ELSE 'retyped' END AS change,
  earlier.type AS old_type, later.type AS new_type
FROM (FROM declared WHERE side = 'earlier') earlier
FULL JOIN (FROM declared WHERE side = 'later') later USING (name, column_name)
WHERE change != 'retyped' OR old_type IS DISTINCT FROM new_type
