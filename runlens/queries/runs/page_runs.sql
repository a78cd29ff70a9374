SELECT (place - 1) // 100 + 1 AS page_no, count(*) AS runs, first(run_id ORDER BY place) AS first_run_id,
  last(last_updated ORDER BY place) AS cursor_updated, last(run_id ORDER BY place) AS cursor_run_id,
  max(place) < (SELECT count(*) FROM run_history) AS has_next
FROM (SELECT *, row_number() OVER (ORDER BY last_updated NULLS LAST, run_id) AS place FROM run_history)
GROUP BY page_no
