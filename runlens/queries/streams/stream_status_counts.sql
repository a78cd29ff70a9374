SELECT pipeline_name, status, count(*) AS runs FROM newest_polls GROUP BY ALL
