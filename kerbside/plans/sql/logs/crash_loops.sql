WITH seen AS (
  SELECT site, ts, event, JSON_TEXT(table) AS table_name, JSON_INTEGER(batch_id) AS batch_id
  FROM log_records
)
SELECT *,
  (SELECT count(DISTINCT ts) FROM seen s
   WHERE s.site = f.site AND event = 'streaming_job_started'
     AND ts BETWEEN first_failed_at AND last_failed_at) AS restarts,
  (SELECT min(ts) FROM seen s
   WHERE s.site = f.site AND s.table_name = f.table_name AND s.batch_id = f.batch_id
     AND event IN ('postgres_write', 'postgres_upsert') AND ts > last_failed_at) AS recovered_at
FROM (
  SELECT site, table_name, batch_id, count(DISTINCT ts) AS failures,
    min(ts) AS first_failed_at, max(ts) AS last_failed_at
  FROM seen
  WHERE event IN ('postgres_write_failed', 'postgres_upsert_failed')
    AND table_name IS NOT NULL AND batch_id IS NOT NULL
  GROUP BY ALL
) f
WHERE failures >= 2
