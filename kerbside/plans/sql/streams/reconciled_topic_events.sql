SELECT * FROM reconcile_all_days(telemetry_clean := topic_events)
