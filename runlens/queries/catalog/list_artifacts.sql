SELECT kind, name, id, etag, row_number() OVER (PARTITION BY kind ORDER BY name) AS row_no
FROM artifacts
QUALIFY kind = 'datasets' AND row_no BETWEEN 6 AND 55
  OR kind = 'notebooks' AND row_no > 3
  OR kind = 'pipelines' AND row_no <= 20
