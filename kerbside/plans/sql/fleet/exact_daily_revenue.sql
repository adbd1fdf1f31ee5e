SELECT vehicle_id, report_date, count(*) AS trips, sum(EXACT(highest)) AS earned
FROM (
  SELECT vehicle_id, event_timestamp::DATE AS report_date, trip_id, max(fare) AS highest
  FROM telemetry_clean
  WHERE trip_id <> ''
  GROUP BY ALL
)
GROUP BY ALL
