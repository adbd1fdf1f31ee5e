SELECT site, label_set, time_bucket(INTERVAL 5 MINUTE, sampled_at) AS window_start,
  sum(if(step < 0, sample_value, coalesce(step, 0))) AS increase,
  count(*) FILTER (step < 0) AS resets, increase / 300 AS per_second
FROM (
  SELECT *,
    sample_value - lag(sample_value) OVER (PARTITION BY site, label_set ORDER BY sampled_at) AS step
  FROM (SELECT DISTINCT * FROM metric_samples)
  WHERE metric = 'api_requests_total' AND isfinite(sample_value)
)
GROUP BY site, label_set, window_start
