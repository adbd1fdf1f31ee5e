SELECT site, rule_name, label_set, sampled_at, observed,
  CASE comparator
    WHEN '>' THEN observed > threshold
    WHEN '>=' THEN observed >= threshold
    WHEN '<' THEN observed < threshold
    WHEN '<=' THEN observed <= threshold
    WHEN '==' THEN observed = threshold
    WHEN '!=' THEN observed <> threshold
    ELSE false
  END AS breached
FROM (
  WITH seen AS (
    SELECT DISTINCT s.*, rule_name, rule_kind, s.metric = r.metric AS is_a,
      s.metric = other_metric AS is_b
    FROM metric_samples s
    JOIN alert_rules r
      ON s.metric IN (r.metric, other_metric) AND label_set = coalesce(label_filter, label_set)
    WHERE NOT isnan(sample_value)
  )
  SELECT site, rule_name, label_set, sampled_at, sample_value AS observed
  FROM seen WHERE rule_kind = 'plain' AND is_a
  UNION ALL
  SELECT site, rule_name, '', sampled_at,
    CASE rule_kind WHEN 'percent' THEN 100 * a / nullif(b, 0) WHEN 'difference' THEN a - b END
  FROM (
    SELECT site, rule_name, rule_kind, sampled_at,
      sum(sample_value) FILTER (is_a) AS a, sum(sample_value) FILTER (is_b) AS b
    FROM seen GROUP BY ALL
  )
)
JOIN alert_rules USING (rule_name)
WHERE NOT isnan(observed)
