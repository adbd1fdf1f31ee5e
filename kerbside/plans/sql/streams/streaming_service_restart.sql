SELECT unnest(runs) AS run_no, table_name, row_count, coalesce(amount, 0) AS amount
FROM (
  SELECT [1] AS runs, 'telemetry_events' AS table_name, count(*) AS row_count, sum(fare) AS amount
  FROM topic_events(telemetry_topic := telemetry_before_restart)
  UNION ALL
  SELECT [1], 'fleet_metrics', count(*), sum(earnings)
  FROM fleet_metrics_stream(telemetry_topic := telemetry_before_restart)
  UNION ALL
  SELECT [1], 'vehicle_expenses', count(*), sum(fuel_cost + maintenance_cost)
  FROM expense_ingest_stream(expense_topic := expenses_before_restart)
  UNION ALL
  SELECT [2, 3], 'telemetry_events', count(*), sum(fare) FROM topic_events
  UNION ALL
  SELECT [2, 3], 'fleet_metrics', count(*), sum(earnings) FROM fleet_metrics_late_data
  UNION ALL
  SELECT [2, 3], 'vehicle_expenses', count(*), sum(fuel_cost + maintenance_cost)
  FROM expense_ingest_stream
)
