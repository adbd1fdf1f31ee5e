SELECT vehicle_id, report_date, if(o.earnings IS NULL, 'added', 'changed') AS change_kind,
  o.earnings AS old_earnings, n.earnings AS new_earnings,
  o.profit AS old_profit, n.profit AS new_profit,
  o.profitability_status AS old_status, n.profitability_status AS new_status
FROM reconcile_all_days n
LEFT JOIN reconciled_events_at_closing(expense_validate := claims_at_closing) o
  USING (vehicle_id, report_date)
WHERE o.earnings IS NULL OR o.earnings <> n.earnings OR o.operating_cost <> n.operating_cost
  OR o.service_flag <> n.service_flag
