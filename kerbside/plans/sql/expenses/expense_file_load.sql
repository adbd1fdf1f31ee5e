SELECT * EXCLUDE (reject_reason)
FROM expense_validate(expense_raw := expense_file_claims)
WHERE reject_reason IS NULL
QUALIFY row_number() OVER (
  PARTITION BY vehicle_id, expense_date ORDER BY file_name DESC, line_no DESC
) = 1
