SELECT site, query_name, count(*) AS batches, sum(n)::BIGINT AS input_rows, max(n) AS max_input_rows,
  avg(ms) FILTER (timed) AS mean_batch_ms,
  1000 * sum(n) FILTER (timed) / sum(ms) FILTER (timed) AS rows_per_second,
  max(ts) AS last_progress_at, max(AS_INSTANT(mark)) AS watermark
FROM (
  SELECT site, ts, JSON_TEXT(query) AS query_name, JSON_INTEGER(batch_id) AS batch_id,
    JSON_INTEGER(input_rows) AS n, JSON_NUMBER(batch_duration_ms) AS ms,
    ms > 0 AND isfinite(ms) AS timed, JSON_TEXT(watermark) AS mark
  FROM log_records
  WHERE event = 'query_progress' AND query_name IS NOT NULL AND batch_id IS NOT NULL
    AND n IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY site, query_name, batch_id ORDER BY ts DESC, line_id DESC
  ) = 1
)
GROUP BY site, query_name
