SELECT expense_date, count(*) AS landed, (SELECT count(*) FROM fleet_roster) AS expected,
  count(*) >= (SELECT count(*) FROM fleet_roster) AS complete,
  (SELECT count(*) FROM fleet_roster) - count(r.vehicle_id) AS missing_vehicles,
  count(*) - count(r.vehicle_id) AS unknown_vehicles
FROM expense_current c LEFT JOIN fleet_roster r ON c.vehicle_id = r.vehicle_id
GROUP BY expense_date
