SELECT error_message AS message, count(*) AS estimated_count
FROM attempts WHERE status = 'Failed' AND error_message != ''
GROUP BY error_message QUALIFY count(*) * 100 >= sum(count(*)) OVER ()
