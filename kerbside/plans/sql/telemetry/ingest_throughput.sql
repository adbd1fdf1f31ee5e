SELECT date_trunc('minute', received_at) AS minute_start,
  count(*) AS received_rows,
  count(*) - count(DISTINCT message_id) AS replayed_rows,
  count(kept) AS stored_rows,
  count(*) - count(kept) AS dropped_rows,
  count(*) FILTER (kept = 'idle') AS idle_rows,
  count(*) FILTER (kept = 'enroute') AS enroute_rows,
  count(*) FILTER (kept = 'on_trip') AS on_trip_rows
FROM (SELECT *, if(len(reasons) = 0, lower(trim(status, ' ')), NULL) AS kept FROM telemetry_checked)
GROUP BY ALL
