SELECT zone,
  count(*) AS active_vehicles,
  count(*) FILTER (status = 'idle') AS idle_vehicles,
  count(*) FILTER (status = 'enroute') AS enroute_vehicles,
  count(*) FILTER (status = 'on_trip') AS on_trip_vehicles,
  100 * sum(idle_vehicles) OVER () / sum(active_vehicles) OVER () AS fleet_idle_percent
FROM vehicle_latest_state
GROUP BY zone
