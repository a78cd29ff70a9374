WITH all_cells AS (
  SELECT name, cell ->> '$.cell_type' AS cell_type, json_array_length(cell, '$.outputs') AS outputs,
    array_to_string([json_extract_string(piece, '$') FOR piece IN json_extract(cell, '$.source[*]')
                     IF json_type(piece) = 'VARCHAR'], '') AS text
  FROM definitions, unnest(json_extract(doc, '$.cells[*]')) AS entries(cell) WHERE kind = 'notebooks'
), notebooks AS (
  SELECT name, doc -> '$.metadata' AS metadata,
    if(json_type(metadata, '$.language_info.name') = 'VARCHAR', metadata ->> '$.language_info.name', NULL) AS preferred,
    if(json_type(doc, '$.language_info.name') = 'VARCHAR', doc ->> '$.language_info.name', NULL) AS fallback,
    if(json_type(doc, '$.bigDataPool.referenceName') = 'VARCHAR',
       doc ->> '$.bigDataPool.referenceName', NULL) AS pool_name
  FROM definitions WHERE kind = 'notebooks'
)
SELECT name, coalesce(preferred, fallback) AS language, pool_name, count(all_cells.name) AS cells,
  count(*) FILTER (cell_type = 'code') AS code_cells, count(*) FILTER (cell_type = 'markdown') AS markdown_cells,
  count(*) FILTER (outputs > 0) AS cells_with_output,
  coalesce(sum(len(regexp_extract_all(text, '[^ \t\r\n][^\n]*'))) FILTER (cell_type = 'code'), 0)::BIGINT AS code_lines
FROM notebooks LEFT JOIN all_cells USING (name) GROUP BY ALL
