SELECT * EXCLUDE (incoming),
  CASE
    WHEN NOT incoming THEN 'kept'
    WHEN count(*) OVER claim = 2 THEN 'updated'
    ELSE 'inserted'
  END AS merge_action
FROM (
  SELECT *, false AS incoming FROM expense_current
  UNION ALL
  SELECT *, true FROM expense_ingest_stream
)
WINDOW claim AS (PARTITION BY vehicle_id, expense_date)
QUALIFY incoming = max(incoming) OVER claim
