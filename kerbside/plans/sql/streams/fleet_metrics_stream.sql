SELECT * FROM fleet_metrics_backfill(telemetry_clean := topic_events)
WHERE window_end <= (SELECT max(event_timestamp) - INTERVAL 10 MINUTE FROM topic_events)
