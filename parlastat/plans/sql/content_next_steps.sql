-- Contents that directly follow each other in a session, with the share of the first one's sessions.
WITH triggered AS (SELECT DISTINCT id, session_id, creation_time, rule_name AS content FROM bot_messages WHERE rule_name IS NOT NULL),
following AS (
  SELECT session_id, content, lead(content) OVER (PARTITION BY session_id ORDER BY creation_time, id) AS next_content FROM triggered)
SELECT content, next_content, count(DISTINCT session_id) AS sessions,
       count(DISTINCT session_id) / (SELECT count(DISTINCT session_id) FROM triggered t WHERE t.content = f.content) AS share
FROM following f WHERE next_content IS NULL OR next_content <> content
GROUP BY content, next_content
