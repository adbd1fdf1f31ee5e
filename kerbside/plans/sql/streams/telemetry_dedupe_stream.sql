SELECT * FROM topic_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, message_id) = 1
