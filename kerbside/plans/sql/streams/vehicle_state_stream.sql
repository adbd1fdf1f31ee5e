SELECT *, idle_minutes > 180 AS idle_too_long
FROM vehicle_idle(telemetry_clean := topic_events)
