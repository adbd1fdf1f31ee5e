SELECT vehicle_id, count(*) AS "days",
  count(*) FILTER (profitability_status = 'UNPROFITABLE') AS unprofitable_days,
  count(*) FILTER (service_flag <> 'OK') AS service_days,
  sum(d.earnings) AS earnings, sum(fuel_cost) AS fuel_cost,
  sum(maintenance_cost) AS maintenance_cost, sum(EXACT(d.profit))::DOUBLE AS profit,
  100 * sum(EXACT(d.profit))::DOUBLE / nullif(sum(d.earnings), 0) AS profit_margin,
  sum(operating_cost) / nullif(sum(distance_covered), 0) AS cost_per_km,
  rank() OVER (ORDER BY sum(EXACT(d.profit))) AS profit_rank
FROM reconcile_all_days d
GROUP BY vehicle_id
