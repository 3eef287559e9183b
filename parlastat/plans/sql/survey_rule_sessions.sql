-- Distinct sessions per survey answer rule (names containing CXF), April 2026.
SELECT rule_name, count(DISTINCT session_id) AS sessions
FROM bot_messages
WHERE session_creation_time >= TIMESTAMP '2026-04-01' AND session_creation_time < TIMESTAMP '2026-05-01'
  AND contains(rule_name, 'CXF')
GROUP BY rule_name
