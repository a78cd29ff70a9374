SELECT kind, name, count(*) FILTER (NOT is_delete) OVER in_order AS version_no, change_seq, etag,
  changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to,
  lead(if(is_delete, 'delete', 'update')) OVER in_order AS ended_by
FROM (SELECT *, false AS is_delete FROM artifacts UNION BY NAME FROM artifact_changes)
WINDOW in_order AS (PARTITION BY kind, name ORDER BY change_seq NULLS FIRST)
QUALIFY NOT is_delete
