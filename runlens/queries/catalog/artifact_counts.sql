SELECT count(*) FILTER (kind = 'notebooks') AS notebooks, count(*) FILTER (kind = 'sqlScripts') AS sql_scripts,
  count(*) FILTER (kind = 'datasets') AS datasets, count(*) FILTER (kind = 'linkedServices') AS linked_services,
  notebooks + sql_scripts + datasets + linked_services AS total
FROM artifacts
