SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, zone, time_of_day,
  count(*) FILTER (is_last) AS active_vehicles,
  count(*) FILTER (is_last AND status = 'idle') AS idle_vehicles,
  count(*) FILTER (is_last AND status = 'enroute') AS enroute_vehicles,
  count(*) FILTER (is_last AND status = 'on_trip') AS on_trip_vehicles,
  count(DISTINCT trip_id) AS trips,
  coalesce(sum(fare) FILTER (is_highest AND trip_id IS NOT NULL), 0) AS earnings
FROM (
  SELECT *,
    row_number() OVER (
      PARTITION BY window_start, zone, vehicle_id ORDER BY event_timestamp DESC, message_id DESC
    ) = 1 AS is_last,
    row_number() OVER (PARTITION BY window_start, zone, trip_id ORDER BY fare DESC) = 1 AS is_highest
  FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_timestamp) AS window_start FROM telemetry_clean
  )
)
GROUP BY window_start, zone, time_of_day
