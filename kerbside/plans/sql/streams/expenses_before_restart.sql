SELECT * FROM expense_topic WHERE received_at < TIMESTAMPTZ '2026-03-03 07:02:30+00'
