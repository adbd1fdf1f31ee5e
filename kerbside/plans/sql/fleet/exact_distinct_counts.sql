SELECT coalesce(event_date, 'all') AS period, coalesce(e.zone, 'all') AS zone, count(*) AS events,
  count(DISTINCT vehicle_id) AS vehicles, count(DISTINCT nullif(driver_id, '')) AS drivers,
  count(DISTINCT nullif(trip_id, '')) AS trips
FROM (SELECT *, event_timestamp::DATE::VARCHAR AS event_date FROM telemetry_clean) e
GROUP BY CUBE (event_date, e.zone)
HAVING count(*) > 0
