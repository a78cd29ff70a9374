SELECT call_id, kind, name, id, etag, properties FROM artifact_lookups JOIN artifacts USING (kind, name)
