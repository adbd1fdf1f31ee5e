WITH latest AS (SELECT * FROM latest_reconciled_day)
SELECT 'vehicle_profit' AS metric, 'vehicle_id=' || vehicle_id AS label_set, profit AS sample_value
FROM latest
UNION ALL
SELECT 'vehicle_profit_margin', 'vehicle_id=' || vehicle_id, profit_margin
FROM latest WHERE profit_margin IS NOT NULL
UNION ALL
SELECT 'vehicles_by_profitability_status', 'status=' || status,
  (SELECT count(*) FROM latest WHERE profitability_status = status)
FROM (VALUES ('PROFITABLE'), ('AT_RISK'), ('UNPROFITABLE')) AS statuses(status)
UNION ALL
SELECT 'vehicles_service_required', '', count(*) FROM latest WHERE service_flag <> 'OK'
UNION ALL
SELECT 'fleet_daily_earnings', '', coalesce(sum(earnings), 0) FROM latest
UNION ALL
SELECT 'fleet_daily_operating_cost', '', coalesce(sum(operating_cost), 0) FROM latest
UNION ALL
SELECT DISTINCT 'profitability_report_date_timestamp', '', epoch(report_date) FROM latest
