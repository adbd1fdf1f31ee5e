SELECT report_date, count(*) AS vehicles,
  sum(round(EXACT(earnings), 2))::DOUBLE AS fleet_earnings,
  sum(round(EXACT(operating_cost), 2))::DOUBLE AS fleet_operating_cost,
  sum(round(EXACT(earnings), 2) - round(EXACT(operating_cost), 2))::DOUBLE AS fleet_profit,
  MAP {
    'PROFITABLE': count(*) FILTER (profitability_status = 'PROFITABLE'),
    'AT_RISK': count(*) FILTER (profitability_status = 'AT_RISK'),
    'UNPROFITABLE': count(*) FILTER (profitability_status = 'UNPROFITABLE')
  } AS status_counts,
  coalesce(list(vehicle_id ORDER BY profit, vehicle_id)
    FILTER (profitability_status = 'UNPROFITABLE'), []) AS unprofitable_vehicles,
  coalesce(list(vehicle_id ORDER BY profit, vehicle_id)
    FILTER (profitability_status = 'AT_RISK'), []) AS at_risk_vehicles
FROM latest_reconciled_day
GROUP BY report_date
