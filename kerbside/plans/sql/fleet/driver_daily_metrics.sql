SELECT named AS driver_id, report_date, count(DISTINCT vehicle_id) AS vehicles,
  count(*) FILTER (is_highest AND trip_id <> '') AS trips,
  coalesce(sum(fare) FILTER (is_highest AND trip_id <> ''), 0) AS earnings,
  min(event_timestamp) AS first_seen_at, max(event_timestamp) AS last_seen_at,
  avg(speed) FILTER (status = 'on_trip') AS mean_trip_speed
FROM (
  SELECT *,
    row_number() OVER (
      PARTITION BY named, report_date, vehicle_id, trip_id ORDER BY fare DESC
    ) = 1 AS is_highest
  FROM (
    SELECT DISTINCT *, if(driver_id <> '', driver_id, 'unknown') AS named,
      event_timestamp::DATE AS report_date
    FROM telemetry_clean
  )
)
GROUP BY named, report_date
