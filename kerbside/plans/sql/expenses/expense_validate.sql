SELECT *,
  CASE
    WHEN expense_id IS NULL THEN 'expense_id'
    WHEN vehicle_id IS NULL THEN 'vehicle_id'
    WHEN expense_date IS NULL THEN 'expense_date'
    WHEN (isfinite(fuel_cost) AND fuel_cost >= 0) IS NOT TRUE THEN 'fuel_cost'
    WHEN (isfinite(maintenance_cost) AND maintenance_cost >= 0) IS NOT TRUE THEN 'maintenance_cost'
    WHEN (isfinite(distance_covered) AND distance_covered >= 0) IS NOT TRUE THEN 'distance_covered'
  END AS reject_reason
FROM (
  SELECT * REPLACE (AS_DATE(expense_date) AS expense_date, AS_INSTANT(generated_at) AS generated_at)
  FROM expense_raw
)
