SELECT * FROM expense_validate WHERE received_at < expense_date + INTERVAL 26 HOUR
