WITH RECURSIVE links AS (
  SELECT DISTINCT [kind, name] AS node, [target_kind, target_name] AS target
  FROM mentions
  WHERE target_kind IN ('pipelines', 'notebooks', 'datasets', 'linkedServices')
    AND [target_kind, target_name] IN (SELECT [kind, name] FROM artifacts)
), reach AS (
  FROM links UNION SELECT reach.node, links.target FROM reach JOIN links ON links.node = reach.target
), blocked AS (
  SELECT node FROM reach WHERE target IN (SELECT node FROM reach WHERE node = target)
), waves AS (
  SELECT [kind, name] AS node, 0::BIGINT AS wave FROM artifacts WHERE [kind, name] NOT IN (FROM blocked)
  UNION
  SELECT links.node, wave + 1 FROM waves JOIN links ON links.target = waves.node WHERE links.node NOT IN (FROM blocked)
)
SELECT kind, name, max(wave) AS wave FROM artifacts LEFT JOIN waves ON node = [kind, name] GROUP BY ALL
