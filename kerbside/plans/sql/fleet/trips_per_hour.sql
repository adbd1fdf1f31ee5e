SELECT hour_start, zone, vehicles, count(fare) AS trips, coalesce(sum(fare), 0) AS earnings,
  count(fare) / vehicles AS trips_per_vehicle
FROM (
  SELECT date_trunc('hour', event_timestamp) AS hour_start, zone,
    count(DISTINCT vehicle_id) AS vehicles
  FROM telemetry_clean
  GROUP BY ALL
)
LEFT JOIN (
  SELECT date_trunc('hour', event_timestamp) AS hour_start, zone, fare FROM trip_final_fare
) USING (hour_start, zone)
GROUP BY hour_start, zone, vehicles
