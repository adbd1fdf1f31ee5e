SELECT vehicle_id, driver_id, trip_id, status, zone, latitude, longitude, speed, event_timestamp
FROM telemetry_clean
QUALIFY row_number() OVER (
  PARTITION BY vehicle_id ORDER BY event_timestamp DESC, message_id DESC
) = 1
