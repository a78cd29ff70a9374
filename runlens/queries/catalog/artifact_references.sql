SELECT kind, name, target_kind, target_name, count(*) AS mentions,
  (target_kind, target_name) IN (SELECT (kind, name) FROM artifacts UNION SELECT (kind, name) FROM compute_resources)
    AS resolved
FROM mentions GROUP BY kind, name, target_kind, target_name
