SELECT kind, name, id, type, etag, properties FROM listed_artifacts
