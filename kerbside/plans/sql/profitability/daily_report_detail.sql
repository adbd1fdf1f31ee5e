SELECT * EXCLUDE (fuel_cost, maintenance_cost, distance_covered)
FROM profitability_in_cents(reconcile_all_days := latest_reconciled_day)
