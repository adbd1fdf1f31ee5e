SELECT * FROM profitability_in_cents WHERE report_date = DATE '2026-03-01'
