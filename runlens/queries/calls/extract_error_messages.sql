SELECT error_id, coalesce(
    if(json_type(doc, '$') = 'VARCHAR', doc ->> '$', NULL),
    nullif(if(json_type(doc, '$.message') = 'VARCHAR', doc ->> '$.message', NULL), ''),
    nullif(if(json_type(doc, '$.error.message') = 'VARCHAR', doc ->> '$.error.message', NULL), ''),
    nullif(if(json_type(doc, '$.response.data.error.message') = 'VARCHAR',
       doc ->> '$.response.data.error.message', NULL), ''),
    'Unknown error occurred'
  ) AS extracted
FROM error_payloads
