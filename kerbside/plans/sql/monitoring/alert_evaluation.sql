SELECT site, rule_name, label_set, sampled_at, observed, severity,
  if(breached, max(began) OVER (PARTITION BY site, rule_name, label_set ORDER BY sampled_at), NULL)
    AS active_since,
  CASE
    WHEN NOT breached THEN 'inactive'
    WHEN sampled_at >= active_since + to_seconds(hold_seconds) THEN 'firing'
    ELSE 'pending'
  END AS alert_state
FROM (
  SELECT *,
    if(lag(breached) OVER alert AND sampled_at <= lag(sampled_at) OVER alert + INTERVAL 8 SECOND,
      NULL, sampled_at) AS began
  FROM alert_conditions
  WINDOW alert AS (PARTITION BY site, rule_name, label_set ORDER BY sampled_at)
)
JOIN alert_rules USING (rule_name)
