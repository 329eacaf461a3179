WITH messages AS (
    SELECT *, count(*) AS deliveries FROM topic_messages GROUP BY ALL
), compared AS (
    SELECT *,
           message_offset - lag(message_offset) OVER (PARTITION BY topic, partition_id ORDER BY message_offset) AS step,
           row_number() OVER (PARTITION BY topic, payload ORDER BY logged_at, partition_id, message_offset) AS attempt
    FROM messages
)
SELECT topic, partition_id, sum(deliveries)::BIGINT AS delivery_count, count(*) AS message_count,
       min(message_offset) AS first_offset, max(message_offset) AS last_offset,
       count(*) FILTER (step > 1) AS gap_count, coalesce(sum(step - 1), 0)::BIGINT AS missing_count,
       count(payload) FILTER (attempt > 1) AS retry_count
FROM compared
GROUP BY ALL
