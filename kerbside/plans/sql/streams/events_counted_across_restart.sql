SELECT * FROM topic_events
WHERE received_at < TIMESTAMPTZ '2026-03-03 07:02:30+00'
  OR coalesce(
    time_bucket(INTERVAL 5 MINUTE, event_timestamp) + INTERVAL 5 MINUTE > (
      SELECT max(event_timestamp) - INTERVAL 10 MINUTE
      FROM topic_events(telemetry_topic := telemetry_before_restart)
    ), true)
