SELECT site, metric, label_set, date_trunc('minute', sampled_at) AS minute_start,
  count(*) AS samples, min(sample_value) AS min_value, max(sample_value) AS max_value,
  avg(sample_value) FILTER (isfinite(sample_value)) AS mean_value,
  arg_max(sample_value, sampled_at) AS latest_value
FROM (SELECT DISTINCT * FROM metric_samples)
WHERE NOT isnan(sample_value)
GROUP BY ALL
