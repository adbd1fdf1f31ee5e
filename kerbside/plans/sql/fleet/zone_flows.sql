SELECT *, rides / sum(rides) OVER (PARTITION BY time_of_day, pickup_zone) AS share
FROM (
  SELECT m.pickup.time_of_day AS time_of_day, pickup_zone, dropoff_zone,
    count(*) AS rides, sum(s.fare) AS earnings,
    avg(wait_minutes) AS mean_wait_minutes, avg(ride_minutes) AS mean_ride_minutes
  FROM trip_summary s JOIN trip_milestones m USING (vehicle_id, trip_id)
  WHERE pickup_at IS NOT NULL
  GROUP BY ALL
)
