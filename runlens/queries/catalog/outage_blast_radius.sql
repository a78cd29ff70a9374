WITH RECURSIVE affected(runtime_name, kind, name, hops) USING KEY (runtime_name, kind, name) AS (
  SELECT name, kind, name, 0::BIGINT
  FROM resources WHERE kind = 'integrationRuntimes' AND coalesce(state, '') NOT IN ('Online', 'Started')
  UNION ALL
  SELECT DISTINCT runtime_name, mentions.kind, mentions.name, hops + 1
  FROM affected JOIN mentions ON target_kind = affected.kind AND target_name = affected.name
  WHERE [runtime_name, mentions.kind, mentions.name] NOT IN (SELECT [runtime_name, kind, name] FROM recurring.affected)
)
FROM affected WHERE hops > 0
