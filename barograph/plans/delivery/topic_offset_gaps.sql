SELECT topic_partition, lag(topic_offset) OVER log + 1 AS first_missing,
       topic_offset - 1 AS last_missing, topic_offset - lag(topic_offset) OVER log - 1 AS missing,
       (lag(received_at) OVER log) AT TIME ZONE 'UTC' AS before_at,
       received_at AT TIME ZONE 'UTC' AS after_at
FROM weather_messages
WINDOW log AS (PARTITION BY topic_partition ORDER BY topic_offset, received_at)
QUALIFY missing > 0
