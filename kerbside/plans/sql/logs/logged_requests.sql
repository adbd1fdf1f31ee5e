SELECT site, ts, JSON_TEXT(method) AS method, JSON_TEXT(path) AS path,
  try_cast(JSON_INTEGER(status) AS INT) AS status, if(isfinite(ms) AND ms >= 0, ms, NULL) AS duration
FROM (SELECT *, JSON_NUMBER(duration_ms) AS ms FROM log_records)
WHERE event = 'http_request' AND method IS NOT NULL AND path IS NOT NULL AND status IS NOT NULL
