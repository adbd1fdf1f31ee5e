SELECT message_id, received_at,
  body ->> 'trip_id' AS trip_id, body ->> 'driver_id' AS driver_id,
  body ->> 'vehicle_id' AS vehicle_id,
  JSON_NUMBER(lat) AS lat, JSON_NUMBER(lon) AS lon, JSON_NUMBER(speed) AS speed,
  body ->> 'status' AS status, JSON_NUMBER(fare) AS fare, body ->> 'timestamp' AS event_time
FROM (SELECT *, try_cast(msg_value AS JSON) AS body FROM telemetry_topic)
