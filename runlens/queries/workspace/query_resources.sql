SELECT kind, name, location, state,
  if(json_type(doc, '$.type') = 'VARCHAR', doc ->> '$.type', NULL) AS runtime_type,
  if(json_type(doc, '$.nodeSize') = 'VARCHAR', doc ->> '$.nodeSize', NULL) AS node_size,
  if(json_type(doc, '$.nodeCount') LIKE '%INT', try_cast(doc ->> '$.nodeCount' AS BIGINT), NULL) AS node_count,
  if(json_type(doc, '$.autoScale.maxNodeCount') LIKE '%INT',
     try_cast(doc ->> '$.autoScale.maxNodeCount' AS BIGINT), NULL) AS max_node_count,
  if(json_type(doc, '$.maxSizeBytes') LIKE '%INT',
     try_cast(doc ->> '$.maxSizeBytes' AS BIGINT), NULL) AS max_size_bytes,
  if(json_type(tier, '$.name') = 'VARCHAR', tier ->> '$.name', NULL) AS sku_name
FROM (SELECT *, try_cast(sku AS JSON) AS tier FROM resources)
WHERE kind IN ('sparkPools', 'sqlPools', 'integrationRuntimes')
