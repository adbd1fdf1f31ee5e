SELECT * FROM telemetry_clean(telemetry_raw := telemetry_decode)
