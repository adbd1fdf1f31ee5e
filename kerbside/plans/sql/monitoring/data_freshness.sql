SELECT
  coalesce(min(age) FILTER (is_event), 'infinity'::DOUBLE) AS telemetry_last_event_age_seconds,
  count(*) FILTER (is_event AND age < 60) AS telemetry_events_last_minute,
  coalesce(min(age) FILTER (NOT is_event), 'infinity'::DOUBLE) AS profitability_last_run_age_seconds
FROM (
  SELECT is_event,
    (epoch_us(TIMESTAMPTZ '2026-03-01 18:00:00+00') - epoch_us(received_at)) / 1e6 AS age
  FROM (
    SELECT received_at, true AS is_event FROM telemetry_clean
    UNION ALL
    SELECT received_at, false FROM expense_validate WHERE reject_reason IS NULL
  )
)
WHERE age >= 0
