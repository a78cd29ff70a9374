SELECT kind, name, id, type, etag, properties, change_seq FROM last_changes WHERE NOT is_delete
UNION ALL
SELECT kind, name, id, type, etag, properties, NULL FROM artifacts ANTI JOIN last_changes USING (kind, name)
