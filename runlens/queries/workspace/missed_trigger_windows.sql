WITH windows AS (
  SELECT trigger_name,
    try_cast(regexp_extract(properties['windowStart'], '^\d{4}-.*T.*(Z|[+-]\d\d:\d\d)$') AS TIMESTAMPTZ) AS since,
    try_cast(regexp_extract(properties['windowEnd'], '^\d{4}-.*T.*(Z|[+-]\d\d:\d\d)$') AS TIMESTAMPTZ) AS stop
  FROM trigger_runs WHERE trigger_type = 'TumblingWindowTrigger' AND status = 'Succeeded' AND stop > since
)
SELECT one.trigger_name, one.stop AS gap_start, min(later.since) AS gap_end
FROM windows one JOIN windows later ON later.trigger_name = one.trigger_name AND later.stop > one.stop
GROUP BY ALL HAVING gap_end > gap_start
