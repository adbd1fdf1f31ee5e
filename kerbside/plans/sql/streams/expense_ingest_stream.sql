SELECT * FROM expense_current(expense_raw := expense_decode)
