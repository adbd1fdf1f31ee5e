SELECT * FROM telemetry_clean WHERE received_at < event_timestamp::DATE + INTERVAL 26 HOUR
