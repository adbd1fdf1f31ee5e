SELECT *,
  fuel_cost - expected_fuel_cost
    > greatest(0.01, 3 * sqrt(avg((fuel_cost - expected_fuel_cost) ^ 2) OVER ())) AS outlier
FROM (
  SELECT vehicle_id, expense_date, distance_covered, fuel_cost,
    avg(fuel_cost) OVER () + if(
      min(distance_covered) OVER () = max(distance_covered) OVER (), 0,
      regr_slope(fuel_cost, distance_covered) OVER ()
        * (distance_covered - avg(distance_covered) OVER ())) AS expected_fuel_cost
  FROM expense_current
  WHERE distance_covered > 0
)
