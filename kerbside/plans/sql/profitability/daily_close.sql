SELECT expense_date AS report_date, landed, expected,
  if(complete, 'reported', 'incomplete') AS outcome,
  profitable, at_risk, unprofitable, profit AS fleet_profit,
  'profitability_report_' || t.report_date AS report_name
FROM expense_completeness c
LEFT JOIN fleet_daily_totals t ON complete AND t.report_date = expense_date
