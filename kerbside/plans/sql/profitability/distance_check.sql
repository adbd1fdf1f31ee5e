SELECT vehicle_id, expense_date, distance_covered AS claimed_km, tracked_km,
  distance_covered > 1.5 * tracked_km AS overclaimed
FROM expense_current
LEFT JOIN (
  SELECT vehicle_id, event_timestamp::DATE AS expense_date,
    sum(if(next_at::DATE = event_timestamp::DATE AND step_minutes > 0 AND step_minutes <= 20
      AND km / step_minutes * 60 <= 200, km, 0)) AS tracked_km
  FROM (
    SELECT *,
      2 * 6371 * asin(sqrt(least(1,
        sin(radians(later.latitude - latitude) / 2) ^ 2
        + cos(radians(latitude)) * cos(radians(later.latitude))
          * sin(radians(later.longitude - longitude) / 2) ^ 2))) AS km
    FROM vehicle_steps
  )
  GROUP BY ALL
) USING (vehicle_id, expense_date)
