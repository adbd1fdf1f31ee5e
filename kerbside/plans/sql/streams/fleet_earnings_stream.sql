SELECT * FROM fleet_earnings(telemetry_clean := topic_events)
