SELECT kind, name,
  CASE WHEN kept.name IS NULL THEN 'listed_only' WHEN listed.name IS NULL THEN 'stored_only' ELSE 'etag_differs' END
    AS drift,
  kept.etag AS stored_etag, listed.etag AS listed_etag
FROM artifacts kept FULL JOIN listed_artifacts listed USING (kind, name)
WHERE kind IN ('pipelines', 'notebooks', 'sqlScripts', 'datasets', 'linkedServices')
  AND (drift != 'etag_differs' OR stored_etag IS DISTINCT FROM listed_etag)
