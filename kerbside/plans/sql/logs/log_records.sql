SELECT line_id, site, log_source, AS_INSTANT(written_at) AS ts, body ->> 'level' AS level,
  body ->> 'service' AS service, body ->> 'stage' AS stage, body ->> 'event' AS event, body
FROM (
  SELECT *, try_cast(line_text AS JSON) AS body, body ->> 'ts' AS written_at FROM log_lines
)
WHERE ts IS NOT NULL AND event IS NOT NULL
