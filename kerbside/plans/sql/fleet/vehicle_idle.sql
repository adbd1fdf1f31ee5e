SELECT *,
  if(status = 'idle' AND last_active_at IS NOT NULL,
    (epoch_us(last_seen_at) - epoch_us(last_active_at)) / 6e7, 0) AS idle_minutes
FROM (
  SELECT vehicle_id,
    last(zone ORDER BY event_timestamp, message_id) AS zone,
    last(status ORDER BY event_timestamp, message_id) AS status,
    max(event_timestamp) AS last_seen_at,
    max(event_timestamp) FILTER (e.status <> 'idle') AS last_active_at
  FROM telemetry_clean e
  GROUP BY vehicle_id
)
