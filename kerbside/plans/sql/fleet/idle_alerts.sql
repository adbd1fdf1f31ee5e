SELECT vehicle_id, zone, status, last_seen_at, last_active_at AS idle_since,
  ((epoch_us(last_seen_at) - epoch_us(last_active_at) + 3000000) // 6000000) / 10 AS idle_minutes,
  count(*) OVER () AS vehicles_idle_too_long
FROM vehicle_idle v
WHERE v.idle_minutes > 180
