SELECT error_id,
  CASE WHEN error_class = 'api' THEN concat(
         'API error: ', message, ' (Code: ' || service_code || ')',
         if(service_code IS NOT NULL AND len(details) > 0,
            ' Details: ' || array_to_string([coalesce(detail.message, '') FOR detail IN details], ', '), NULL),
         ' (Request ID: ' || nullif(request_id, '') || ')')
       WHEN error_class = 'auth' THEN concat('Authentication failed: ', message)
       WHEN error_class = 'config' THEN concat('Configuration error: ', message)
       WHEN system_code IN ('ENOTFOUND', 'ECONNREFUSED')
         THEN 'Network error: Unable to connect to the service. '
           || 'Please check your workspace URL and network connectivity.'
       WHEN system_code = 'ETIMEDOUT' OR message LIKE '%timeout%'
         THEN 'Request timeout: The operation took too long to complete. Please try again.'
       ELSE context || ': ' || coalesce(nullif(message, ''), 'Unknown error occurred') END AS long_text,
  'Error in ' || context || ': ' || CASE error_class
       WHEN 'api' THEN concat('API error: ', message, ' (Code: ' || service_code || ')')
       WHEN 'auth' THEN concat('Authentication error: ', message)
       WHEN 'config' THEN concat('Configuration error: ', message)
       ELSE coalesce(nullif(message, ''), 'An error occurred') END AS short_text
FROM call_errors
