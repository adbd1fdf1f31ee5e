SELECT *, lead(e) OVER vehicle AS later, lead(event_timestamp) OVER vehicle AS next_at,
  (epoch_us(next_at) - epoch_us(event_timestamp)) / 6e7 AS step_minutes
FROM telemetry_clean e
WINDOW vehicle AS (PARTITION BY vehicle_id ORDER BY event_timestamp, message_id)
