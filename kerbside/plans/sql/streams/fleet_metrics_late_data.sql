SELECT * FROM fleet_metrics_backfill(telemetry_clean := events_counted_across_restart)
WHERE window_end <= (SELECT max(event_timestamp) - INTERVAL 10 MINUTE FROM topic_events)
