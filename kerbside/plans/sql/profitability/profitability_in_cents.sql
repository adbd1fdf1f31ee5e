SELECT * REPLACE (
  round(EXACT(earnings), 2)::DOUBLE AS earnings,
  round(EXACT(fuel_cost), 2)::DOUBLE AS fuel_cost,
  round(EXACT(maintenance_cost), 2)::DOUBLE AS maintenance_cost,
  round(EXACT(operating_cost), 2)::DOUBLE AS operating_cost,
  round(EXACT(profit), 2)::DOUBLE AS profit,
  round(EXACT(profit_margin), 2)::DOUBLE AS profit_margin,
  round(EXACT(distance_covered), 2)::DOUBLE AS distance_covered
)
FROM reconcile_all_days
