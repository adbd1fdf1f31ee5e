SELECT vehicle_id, report_date, service_flag, profitability_status, profit, profit_margin
FROM reconcile_all_days
WHERE NOT (service_flag = 'OK' AND profitability_status = 'PROFITABLE')
