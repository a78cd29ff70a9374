-- DuckDB's levenshtein counts bytes, so "within one edit" is spelt out: equal but for one place in either name.
WITH unknown_names AS (
  SELECT *, lower(name) AS a FROM artifact_lookups ANTI JOIN artifacts USING (kind, name) WHERE name != ''
), near AS (
  SELECT call_id, suggestion, (a != b)::BIGINT AS distance
  FROM unknown_names JOIN (SELECT kind, name AS suggestion, lower(name) AS b FROM artifacts) USING (kind)
  WHERE abs(length(a) - length(b)) <= 1 AND list_bool_or([
    a[:i] = b[:i] AND (a[i + 2:] IN (b[i + 1:], b[i + 2:]) OR a[i + 1:] = b[i + 2:]) FOR i IN range(length(a) + 1)])
)
SELECT DISTINCT ON (call_id) call_id, kind, name, suggestion, distance
FROM unknown_names LEFT JOIN near USING (call_id) ORDER BY distance, suggestion
