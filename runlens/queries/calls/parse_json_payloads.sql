SELECT error_id, is_valid,
  CASE WHEN type = 'varchar' THEN 'string' WHEN type IN ('bigint', 'ubigint', 'double') THEN 'number' ELSE type END
    AS json_type,
  CASE type WHEN 'object' THEN len(json_keys(value)) WHEN 'array' THEN json_array_length(value)::BIGINT END
    AS member_count,
  value::VARCHAR AS parsed
FROM (SELECT *, coalesce(doc, '{}') AS value, lower(json_type(value)) AS type FROM error_payloads)
