SELECT message_id, received_at,
  body ->> 'expense_id' AS expense_id, body ->> 'vehicle_id' AS vehicle_id,
  JSON_NUMBER(fuel_cost) AS fuel_cost, JSON_NUMBER(maintenance_cost) AS maintenance_cost,
  JSON_NUMBER(distance_covered) AS distance_covered, body ->> 'service_flag' AS service_flag,
  body ->> 'expense_date' AS expense_date, body ->> 'generated_at' AS generated_at
FROM (SELECT *, try_cast(msg_value AS JSON) AS body FROM expense_topic)
