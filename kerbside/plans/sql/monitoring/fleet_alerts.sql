SELECT rule_name, label_set, observed, comparator, threshold, severity, true AS evaluated
FROM alert_conditions(metric_samples := own_samples)
JOIN alert_rules USING (rule_name)
WHERE breached
