SELECT *, (epoch_us(watermark) - epoch_us(event_timestamp)) / 1e6 AS behind_seconds
FROM (
  SELECT message_id, vehicle_id, event_timestamp,
    time_bucket(INTERVAL 5 MINUTE, event_timestamp) + INTERVAL 5 MINUTE AS window_end,
    max(event_timestamp) OVER (
      ORDER BY received_at, message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - INTERVAL 10 MINUTE AS watermark
  FROM (SELECT DISTINCT * FROM telemetry_clean)
)
WHERE window_end <= watermark
