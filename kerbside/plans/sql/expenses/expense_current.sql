SELECT * EXCLUDE (message_id, received_at, reject_reason)
FROM expense_validate
WHERE reject_reason IS NULL
QUALIFY row_number() OVER (
  PARTITION BY vehicle_id, expense_date ORDER BY received_at DESC, message_id DESC
) = 1
