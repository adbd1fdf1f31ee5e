SELECT * FROM telemetry_clean UNION ALL SELECT * FROM topic_events
