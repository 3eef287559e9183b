-- Rules seen in April 2026 with topic path and last segment, without push rules.
SELECT DISTINCT rule_name, coalesce(topic_path, '') AS topic_path,
       CASE WHEN coalesce(topic_path, '') LIKE '%/%' THEN regexp_extract(topic_path, '[^/]*$', 0)
            ELSE coalesce(topic_path, '') END AS segment
FROM bot_messages
WHERE creation_time >= TIMESTAMP '2026-04-01' AND creation_time < TIMESTAMP '2026-05-01'
  AND rule_name IS NOT NULL AND NOT contains(rule_name, 'push') AND NOT contains(rule_name, 'PUSH')
