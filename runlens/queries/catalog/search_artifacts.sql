SELECT kind, name, id, etag, count(*) OVER () AS total_found
FROM artifacts
WHERE kind IN ('notebooks', 'sqlScripts', 'datasets', 'linkedServices')
  AND regexp_matches(name, '(ledger|café)[_ ]|_raw_', 'i')
