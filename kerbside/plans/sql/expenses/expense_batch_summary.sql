SELECT v.expense_date, claims, rejected, claims - rejected - count(vehicle_id) AS superseded,
  count(vehicle_id) AS vehicles,
  count(*) FILTER (service_flag = 'SERVICE_REQUIRED') AS service_required,
  coalesce(sum(COLUMNS(['fuel_cost', 'maintenance_cost', 'distance_covered'])), 0)
FROM (
  SELECT expense_date, count(*) AS claims, count(reject_reason) AS rejected
  FROM (SELECT DISTINCT * FROM expense_validate)
  GROUP BY ALL
) v
LEFT JOIN expense_current c ON c.expense_date = v.expense_date
GROUP BY v.expense_date, claims, rejected
