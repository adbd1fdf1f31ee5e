SELECT s.* EXCLUDE (fleet_idle_percent),
  ((20000 * idle_vehicles + active_vehicles) // (2 * active_vehicles)) / 1e4 AS idle_ratio,
  (SELECT count(*) FROM trip_final_fare f WHERE f.zone = s.zone) AS trips,
  (SELECT coalesce(sum(fare), 0) FROM trip_final_fare f WHERE f.zone = s.zone) AS earnings
FROM fleet_state_by_zone s
