SELECT * FROM profitability_gauges
UNION ALL
SELECT 'fleet_' || name, 'zone=' || zone, value
FROM (
  UNPIVOT (SELECT * EXCLUDE (fleet_idle_percent) FROM fleet_state_by_zone) ON COLUMNS('_vehicles')
)
UNION ALL
SELECT unnest(['fleet_trips_total', 'fleet_earnings_total']),
  'time_of_day=' || time_of_day || ',zone=' || zone, unnest([count(*), sum(fare)])
FROM trip_final_fare GROUP BY zone, time_of_day
UNION ALL
SELECT 'vehicle_idle_minutes', 'vehicle_id=' || vehicle_id || ',zone=' || zone, idle_minutes
FROM vehicle_idle
UNION ALL
SELECT 'vehicles_idle_too_long', '', count(*) FROM idle_alerts
UNION ALL
SELECT 'idle_alert_threshold_minutes', '', 180
UNION ALL
SELECT name, '', value FROM (UNPIVOT (SELECT * FROM data_freshness) ON COLUMNS(*))
