SELECT * FROM reconcile_all_days(telemetry_clean := events_at_closing)
