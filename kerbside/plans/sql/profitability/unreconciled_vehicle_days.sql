SELECT *, vehicle_id IN (SELECT vehicle_id FROM fleet_roster) AS in_roster
FROM (
  SELECT r.vehicle_id, report_date, 'no_expense' AS issue, earnings, NULL::DOUBLE AS operating_cost
  FROM vehicle_daily_revenue r
  ANTI JOIN expense_current c ON c.vehicle_id = r.vehicle_id AND expense_date = report_date
  UNION ALL
  SELECT c.vehicle_id, expense_date, 'no_telemetry', NULL, fuel_cost + maintenance_cost
  FROM expense_current c
  ANTI JOIN telemetry_clean e ON c.vehicle_id = e.vehicle_id AND expense_date = event_timestamp::DATE
  WHERE distance_covered > 0
)
