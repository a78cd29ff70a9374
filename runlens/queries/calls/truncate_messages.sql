SELECT error_id, if(length(message) > 1000, left(message, 1000) || '... (truncated)', message) AS message,
  length(call_errors.message) AS original_length, coalesce(original_length > 1000, false) AS was_truncated
FROM call_errors
