SELECT vehicle_id, any_value(worked_before) AS idle_since, max(event_timestamp) AS last_idle_at,
  last(zone ORDER BY event_timestamp, message_id) AS zone,
  (epoch_us(last_idle_at) - epoch_us(idle_since)) / 6e7 AS idle_minutes,
  any_value(worked_after) AS resumed_at
FROM (
  SELECT *,
    count(worked_at) OVER (vehicle ROWS UNBOUNDED PRECEDING) AS spell,
    max(worked_at) OVER (vehicle ROWS UNBOUNDED PRECEDING) AS worked_before,
    min(worked_at) OVER (vehicle ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS worked_after
  FROM (
    SELECT DISTINCT *, if(status <> 'idle', event_timestamp, NULL) AS worked_at FROM telemetry_clean
  )
  WINDOW vehicle AS (PARTITION BY vehicle_id ORDER BY event_timestamp, message_id)
)
WHERE status = 'idle'
GROUP BY vehicle_id, spell
HAVING idle_minutes > 180
