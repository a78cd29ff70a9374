WITH marked AS (
  SELECT *, row_number() OVER in_order AS place, status IS DISTINCT FROM lag(status) OVER in_order AS changed
  FROM polls WHERE last_updated IS NOT NULL
  WINDOW in_order AS (PARTITION BY run_id ORDER BY last_updated, status_rank NULLS FIRST, poll_id)
), periods AS (
  SELECT run_id, period_no, status, min(last_updated) AS valid_from, count(*) AS polls
  FROM (SELECT *, count(*) FILTER (changed) OVER (PARTITION BY run_id ORDER BY place) AS period_no FROM marked)
  GROUP BY ALL
)
SELECT run_id, period_no, status, valid_from, lead(valid_from) OVER earlier AS valid_to, polls,
  count(*) FILTER (status IN ('Succeeded', 'Failed', 'Cancelled')) OVER earlier > 0 AS after_finish
FROM periods
WINDOW earlier AS (PARTITION BY run_id ORDER BY period_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
