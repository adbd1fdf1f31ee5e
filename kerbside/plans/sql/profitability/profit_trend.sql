SELECT d.vehicle_id, d.report_date,
  count(*) FILTER (d.report_date - e.report_date < 7) AS week_days,
  (sum(EXACT(e.profit)) FILTER (d.report_date - e.report_date < 7))::DOUBLE AS week_profit,
  (sum(EXACT(e.profit)) FILTER (d.report_date - e.report_date >= 7))::DOUBLE AS prior_week_profit,
  coalesce(week_profit < 0 AND prior_week_profit >= 0, false) AS turning_unprofitable
FROM reconcile_all_days d
JOIN reconcile_all_days e
  ON e.vehicle_id = d.vehicle_id AND d.report_date - e.report_date BETWEEN 0 AND 13
GROUP BY d.vehicle_id, d.report_date
