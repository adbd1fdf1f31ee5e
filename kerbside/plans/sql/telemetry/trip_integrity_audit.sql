SELECT trip_id,
  count(*) FILTER (fare < fare_before) AS fare_drops,
  count(*) FILTER (status = 'enroute' AND status_before = 'on_trip') AS status_reversals,
  count(DISTINCT vehicle_id) AS vehicles,
  max(fare) AS max_fare, last(fare ORDER BY event_timestamp, message_id) AS last_fare
FROM (
  SELECT *, lag(fare) OVER trip AS fare_before, lag(status) OVER trip AS status_before
  FROM telemetry_clean
  WHERE trip_id <> ''
  WINDOW trip AS (PARTITION BY trip_id ORDER BY event_timestamp, message_id)
)
GROUP BY trip_id
HAVING fare_drops > 0 OR status_reversals > 0 OR vehicles > 1
