SELECT DISTINCT ON (kind, name) kind, name, id, type, etag, properties, change_seq
FROM (FROM artifacts UNION ALL BY NAME FROM artifact_changes WHERE NOT is_delete)
ORDER BY change_seq DESC NULLS LAST
