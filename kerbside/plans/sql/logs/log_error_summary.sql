SELECT level, if(service <> '', service, 'unknown') AS service,
  if(stage <> '', stage, 'unknown') AS stage, event,
  count(*) AS records, count(DISTINCT site) AS sites, min(ts) AS first_at, max(ts) AS last_at,
  string_split(last(JSON_TEXT(error) ORDER BY ts, line_id), chr(10))[1] AS last_error
FROM log_records
WHERE level IN ('WARNING', 'ERROR')
GROUP BY 1, 2, 3, 4
