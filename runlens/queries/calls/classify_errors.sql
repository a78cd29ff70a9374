SELECT error_id,
  CASE WHEN error_class IN ('api', 'auth', 'config') THEN error_class
       WHEN system_code IN ('ENOTFOUND', 'ECONNREFUSED') THEN 'network'
       WHEN system_code = 'ETIMEDOUT' OR message LIKE '%timeout%' THEN 'timeout'
       ELSE 'generic' END AS category,
  if(error_class IN ('auth', 'config') OR error_class = 'api' AND status_code IN (400, 401, 403, 404, 429),
     'InvalidRequest', 'InternalError') AS error_code
FROM call_errors
