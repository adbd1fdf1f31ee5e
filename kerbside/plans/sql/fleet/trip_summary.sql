SELECT vehicle_id, trip_id, dispatched_at,
  pickup.event_timestamp AS pickup_at, pickup.zone AS pickup_zone,
  dropoff.event_timestamp AS dropoff_at, dropoff.zone AS dropoff_zone,
  (epoch_us(pickup_at) - epoch_us(dispatched_at)) / 6e7 AS wait_minutes,
  (epoch_us(dropoff_at) - epoch_us(pickup_at)) / 6e7 AS ride_minutes,
  fare
FROM trip_milestones
