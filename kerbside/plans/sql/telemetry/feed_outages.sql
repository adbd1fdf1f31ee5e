SELECT lag(received_at) OVER (ORDER BY received_at) AS silent_since, received_at AS resumed_at,
  (epoch_us(resumed_at) - epoch_us(silent_since)) / 1e6 AS silent_seconds
FROM telemetry_clean
QUALIFY silent_seconds > 60
