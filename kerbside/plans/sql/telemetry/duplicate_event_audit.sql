SELECT event_id, min(vehicle_id) AS vehicle_id, count(*) AS row_count,
  count(DISTINCT message_id) AS messages,
  count(DISTINCT (driver_id, latitude, longitude, speed, fare)) AS variants,
  min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM telemetry_clean
GROUP BY event_id
HAVING count(*) > 1
