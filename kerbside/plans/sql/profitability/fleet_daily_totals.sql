SELECT report_date, count(*) AS vehicles, sum(d.earnings) AS earnings,
  sum(operating_cost) AS operating_cost, sum(EXACT(d.profit))::DOUBLE AS profit,
  count(*) FILTER (profitability_status = 'PROFITABLE') AS profitable,
  count(*) FILTER (profitability_status = 'AT_RISK') AS at_risk,
  count(*) FILTER (profitability_status = 'UNPROFITABLE') AS unprofitable,
  count(*) FILTER (service_flag <> 'OK') AS service_required,
  count(*) FILTER (d.profit < 0 AND d.earnings >= fuel_cost) AS lost_to_maintenance,
  sum(EXACT(d.profit)) < 0 AS fleet_loss
FROM reconcile_all_days d
GROUP BY report_date
