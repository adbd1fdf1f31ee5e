SELECT vehicle_id, event_timestamp AS gap_start, next_at AS gap_end, step_minutes AS gap_minutes,
  trip_id, zone, fare AS last_fare,
  coalesce(trip_id <> '' AND trip_id = later.trip_id, false) AS trip_resumed
FROM vehicle_steps
WHERE step_minutes > 20 AND status <> 'idle'
