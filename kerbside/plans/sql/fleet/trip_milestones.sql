SELECT vehicle_id, trip_id, min(event_timestamp) AS dispatched_at, max(fare) AS fare,
  first(e ORDER BY event_timestamp, message_id) FILTER (status = 'on_trip') AS pickup,
  last(e ORDER BY event_timestamp, message_id) FILTER (status = 'on_trip') AS dropoff
FROM telemetry_clean e
WHERE trip_id <> ''
GROUP BY vehicle_id, trip_id
