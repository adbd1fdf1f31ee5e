SELECT 'local' AS site, TIMESTAMPTZ '2026-03-01 18:00:00+00' AS sampled_at, * FROM metrics_snapshot
