WITH checked AS (
  SELECT run_id, doc -> '$.parameters' AS specs, try_cast(parameters AS JSON) AS given
  FROM run_history JOIN workflows USING (pipeline_name) WHERE json_type(doc, '$.parameters') = 'OBJECT'
), declared AS (
  SELECT run_id, unnest(json_keys(specs)) AS parameter, unnest(json_extract(specs, '$.*')) AS spec FROM checked
), passed AS (
  SELECT run_id, unnest(json_keys(given)) AS parameter, unnest(json_extract(given, '$.*')) AS value FROM checked
)
SELECT run_id, parameter,
  CASE WHEN spec IS NULL THEN 'undeclared'
       WHEN coalesce(value::VARCHAR, 'null') IN ('null', '""')
         THEN if(coalesce(json_type(spec, '$.defaultValue'), 'NULL') = 'NULL', 'missing', NULL)
       WHEN NOT CASE spec ->> '$.type'
         WHEN 'String' THEN json_type(value) = 'VARCHAR'
         WHEN 'SecureString' THEN json_type(value) = 'VARCHAR'
         WHEN 'Int' THEN regexp_full_match(value::VARCHAR, '-?\d+')
         WHEN 'Float' THEN regexp_matches(value::VARCHAR, '^-?\d')
         WHEN 'Bool' THEN json_type(value) = 'BOOLEAN'
         WHEN 'Array' THEN json_type(value) = 'ARRAY'
         WHEN 'Object' THEN json_type(value) = 'OBJECT'
       END THEN 'wrong_type' END AS issue
FROM declared FULL JOIN passed USING (run_id, parameter)
WHERE issue IS NOT NULL
