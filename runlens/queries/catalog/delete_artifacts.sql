SELECT kind, name, id, type, etag, properties
FROM artifacts ANTI JOIN (FROM artifact_changes WHERE is_delete) USING (kind, name)
