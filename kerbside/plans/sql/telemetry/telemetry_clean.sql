SELECT message_id, received_at,
  sha256(trim(t.vehicle_id, ' ') || '|' || event_time || '|' || coalesce(trip_id, '') || '|'
    || lower(trim(t.status, ' '))) AS event_id,
  trip_id, trim(driver_id, ' ') AS driver_id, trim(t.vehicle_id, ' ') AS vehicle_id,
  lat AS latitude, lon AS longitude, coalesce(speed, 0) AS speed,
  lower(trim(t.status, ' ')) AS status, coalesce(fare, 0) AS fare,
  'Colombo_' || if(lat >= 6.9271::DOUBLE, 'North', 'South')
    || if(lon >= 79.8612::DOUBLE, 'east', 'west') AS zone,
  CASE
    WHEN hour(event_timestamp) BETWEEN 6 AND 9 THEN 'morning_peak'
    WHEN hour(event_timestamp) BETWEEN 10 AND 15 THEN 'midday'
    WHEN hour(event_timestamp) BETWEEN 16 AND 19 THEN 'evening_peak'
    ELSE 'night'
  END AS time_of_day,
  event_timestamp
FROM telemetry_checked t
WHERE len(reasons) = 0
