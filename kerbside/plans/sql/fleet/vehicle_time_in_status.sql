SELECT vehicle_id, report_date,
  sum(if(status = 'idle', spent, 0)) AS idle_minutes,
  sum(if(status = 'enroute', spent, 0)) AS enroute_minutes,
  sum(if(status = 'on_trip', spent, 0)) AS on_trip_minutes,
  on_trip_minutes / sum(spent) AS utilization
FROM (
  SELECT *,
    (epoch_us(least(next_at, (report_date + 1)::TIMESTAMPTZ))
      - epoch_us(greatest(event_timestamp, report_date::TIMESTAMPTZ))) / 6e7 AS spent
  FROM (
    SELECT *, event_timestamp::DATE + unnest([0, 1]) AS report_date
    FROM vehicle_steps
    WHERE step_minutes <= 20
  )
)
WHERE spent > 0
GROUP BY vehicle_id, report_date
