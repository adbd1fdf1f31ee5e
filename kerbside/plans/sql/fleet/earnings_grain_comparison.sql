SELECT report_date, window_trips, window_earnings,
  coalesce(final_trips, 0) AS final_trips, coalesce(final_earnings, 0) AS final_earnings,
  coalesce(daily_trips, 0) AS daily_trips, coalesce(daily_earnings, 0) AS daily_earnings
FROM (
  SELECT window_start::DATE AS report_date, sum(trips)::BIGINT AS window_trips,
    sum(earnings) AS window_earnings
  FROM fleet_metrics_backfill GROUP BY ALL
)
LEFT JOIN (
  SELECT event_timestamp::DATE AS report_date, count(*) AS final_trips, sum(fare) AS final_earnings
  FROM trip_final_fare GROUP BY ALL
) USING (report_date)
LEFT JOIN (
  SELECT report_date, sum(trips)::BIGINT AS daily_trips, sum(earnings) AS daily_earnings
  FROM vehicle_daily_revenue GROUP BY ALL
) USING (report_date)
