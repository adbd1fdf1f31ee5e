SELECT expense_id, vehicle_id, expense_date, fuel_cost + maintenance_cost AS operating_cost,
  count(*) OVER (PARTITION BY expense_id) AS uses
FROM expense_current
QUALIFY uses > 1
