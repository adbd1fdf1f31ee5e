SELECT * FROM reconciled_all_events(expense_current := expense_merge)
