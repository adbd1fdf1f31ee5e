SELECT snapshot_at, zone,
  count(*) AS active_vehicles,
  count(*) FILTER (status = 'idle') AS idle_vehicles,
  count(*) FILTER (status = 'enroute') AS enroute_vehicles,
  count(*) FILTER (status = 'on_trip') AS on_trip_vehicles
FROM generate_series(
  TIMESTAMPTZ '2026-02-16 01:00:00+00', TIMESTAMPTZ '2026-03-02 00:00:00+00', INTERVAL 1 HOUR
) AS hours(snapshot_at)
JOIN vehicle_steps s
  ON event_timestamp <= snapshot_at AND snapshot_at < coalesce(next_at, TIMESTAMPTZ 'infinity')
GROUP BY snapshot_at, zone
