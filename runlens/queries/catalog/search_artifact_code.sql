WITH texts AS (
  SELECT kind, name, 0::BIGINT AS cell_no, doc ->> '$.content.query' AS text
  FROM definitions WHERE kind = 'sqlScripts' AND json_type(doc, '$.content.query') = 'VARCHAR'
  UNION ALL
  SELECT kind, name, cell_no,
    array_to_string([json_extract_string(piece, '$') FOR piece IN json_extract(cell, '$.source[*]')
                     IF json_type(piece) = 'VARCHAR'], '')
  FROM definitions, unnest(json_extract(doc, '$.cells[*]')) WITH ORDINALITY AS entries(cell, cell_no)
  WHERE kind = 'notebooks' AND (cell ->> '$.cell_type') = 'code'
)
SELECT kind, name, cell_no, line_no, line
FROM texts, unnest(string_split(text, chr(10))) WITH ORDINALITY AS lines(line, line_no)
WHERE regexp_matches(line, 'stg[.]ledger_[a-z]+', 'i')
