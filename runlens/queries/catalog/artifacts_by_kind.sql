SELECT name, id, etag,
  if(json_type(doc, '$.type') = 'VARCHAR', doc ->> '$.type', NULL) AS dataset_type,
  if(json_type(doc, '$.linkedServiceName.referenceName') = 'VARCHAR',
     doc ->> '$.linkedServiceName.referenceName', NULL) AS linked_service,
  if(json_type(doc, '$.folder.name') = 'VARCHAR', doc ->> '$.folder.name', NULL) AS folder,
  if(json_type(doc, '$.description') = 'VARCHAR', doc ->> '$.description', NULL) AS description,
  if(json_type(doc, '$.structure') = 'ARRAY', json_array_length(doc, '$.structure')::BIGINT, NULL) AS column_count
FROM definitions WHERE kind = 'datasets'
