SELECT site, rule_name, label_set, active_since, severity,
  min(sampled_at) AS fired_at, max(sampled_at) AS last_firing_at,
  (epoch_us(last_firing_at) - epoch_us(fired_at)) / 1e6 AS firing_seconds,
  last(if(next_at <= sampled_at + INTERVAL 8 SECOND, next_at, NULL) ORDER BY sampled_at)
    AS resolved_at
FROM (
  SELECT *,
    lead(sampled_at) OVER (PARTITION BY site, rule_name, label_set ORDER BY sampled_at) AS next_at
  FROM alert_evaluation
)
WHERE alert_state = 'firing'
GROUP BY site, rule_name, label_set, active_since, severity
