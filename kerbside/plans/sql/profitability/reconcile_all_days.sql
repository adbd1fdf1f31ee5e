SELECT vehicle_id, report_date, took::VARCHAR::DOUBLE AS earnings, fuel_cost, maintenance_cost,
  spent::VARCHAR::DOUBLE AS operating_cost, (took - spent)::VARCHAR::DOUBLE AS profit,
  (100000000 * (took - spent))::VARCHAR::DOUBLE
    / nullif((1000000 * took)::VARCHAR::DOUBLE, 0) AS profit_margin,
  distance_covered, if(service_flag = 'SERVICE_REQUIRED', service_flag, 'OK') AS service_flag,
  if(took < spent, 'UNPROFITABLE', if(9 * took < 10 * spent, 'AT_RISK', 'PROFITABLE'))
    AS profitability_status
FROM (
  SELECT *, coalesce(earned, 0) AS took, EXACT(fuel_cost) + EXACT(maintenance_cost) AS spent
  FROM (SELECT *, expense_date AS report_date FROM expense_current)
  LEFT JOIN exact_daily_revenue USING (vehicle_id, report_date)
)
