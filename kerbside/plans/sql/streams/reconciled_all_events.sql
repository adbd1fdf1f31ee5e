SELECT * FROM reconcile_all_days(telemetry_clean := all_events)
