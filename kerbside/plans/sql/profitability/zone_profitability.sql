SELECT report_date, coalesce(best.zone, 'unknown') AS zone,
  coalesce(best.time_of_day, 'unknown') AS time_of_day,
  sum(earned) AS earnings, sum(spent) AS operating_cost, sum(earned - spent) AS profit
FROM (
  SELECT report_date, best, coalesce(best.fare, 0) AS earned,
    operating_cost * coalesce(best.fare / earnings, 1) AS spent
  FROM reconcile_all_days
  LEFT JOIN (
    SELECT vehicle_id, event_timestamp::DATE AS report_date,
      last(e ORDER BY fare, event_timestamp, message_id) AS best
    FROM telemetry_clean e
    WHERE trip_id <> ''
    GROUP BY vehicle_id, report_date, trip_id
    HAVING max(fare) > 0
  ) USING (vehicle_id, report_date)
)
GROUP BY ALL
