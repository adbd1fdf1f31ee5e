SELECT site, date_trunc('minute', ts) AS minute_start,
  count(*) FILTER (event = 'telemetry_batch_published') AS published,
  count(*) FILTER (event = 'telemetry_batch_failed') AS publish_failures,
  count(*) FILTER (event IN ('postgres_write', 'postgres_upsert')) AS writes,
  count(*) FILTER (event IN ('postgres_write_failed', 'postgres_upsert_failed')) AS write_failures,
  CASE
    WHEN publish_failures > 0 THEN 'broker'
    WHEN write_failures > 0 THEN 'storage'
    WHEN published = 0 THEN 'producer'
    WHEN writes = 0 THEN 'processing'
    ELSE 'healthy'
  END AS verdict
FROM log_records
GROUP BY site, minute_start
