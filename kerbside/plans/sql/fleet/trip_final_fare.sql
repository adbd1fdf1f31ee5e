SELECT trip_id, vehicle_id, zone, time_of_day, fare, event_timestamp
FROM telemetry_clean
WHERE trip_id <> ''
QUALIFY row_number() OVER (
  PARTITION BY trip_id ORDER BY fare DESC, event_timestamp DESC, message_id DESC
) = 1
