SELECT vehicle_id, min(report_date) AS first_date, max(report_date) AS last_date, count(*) AS "days",
  -sum(profit) AS loss, sum(maintenance_cost) AS maintenance_cost,
  max(report_date) = (SELECT max(expense_date) FROM expense_current) AS ongoing
FROM (
  SELECT *,
    report_date - row_number() OVER (PARTITION BY vehicle_id ORDER BY report_date)::INT AS streak
  FROM reconcile_all_days
  WHERE profitability_status = 'UNPROFITABLE'
)
GROUP BY vehicle_id, streak
HAVING count(*) >= 2
