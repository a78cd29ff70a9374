SELECT count(*) FILTER (kind = 'notebooks') AS notebooks, count(*) FILTER (kind = 'sqlScripts') AS sql_scripts,
  notebooks + sql_scripts AS total
FROM artifacts WHERE name ILIKE '%audit%' OR name ILIKE '%backfill%'
