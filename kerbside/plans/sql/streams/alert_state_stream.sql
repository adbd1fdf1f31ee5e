SELECT site, rule_name, label_set, sampled_at AS last_sampled_at, observed, active_since,
  alert_state,
  count(DISTINCT if(alert_state = 'firing', active_since, NULL)) OVER alert AS times_fired
FROM alert_evaluation
WINDOW alert AS (PARTITION BY site, rule_name, label_set)
QUALIFY sampled_at = max(sampled_at) OVER alert
