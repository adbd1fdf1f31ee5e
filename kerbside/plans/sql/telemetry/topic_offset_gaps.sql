SELECT topic_name, topic_partition,
  lag(topic_offset) OVER offsets + 1 AS first_missing, topic_offset - 1 AS last_missing,
  topic_offset - lag(topic_offset) OVER offsets - 1 AS missing_messages,
  lag(received_at) OVER offsets AS before_at, received_at AS after_at
FROM (
  SELECT 'telemetry_topic' AS topic_name, * FROM telemetry_topic
  UNION ALL
  SELECT 'expense_topic', * FROM expense_topic
)
WINDOW offsets AS (PARTITION BY topic_name, topic_partition ORDER BY topic_offset, received_at)
QUALIFY missing_messages > 0
