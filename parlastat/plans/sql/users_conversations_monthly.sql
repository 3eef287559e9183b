-- Conversations and unique users of April 2026.
SELECT DATE '2026-04-01' AS period,
       count(DISTINCT session_id) AS conversations,
       count(DISTINCT substr(session_id, 1, 20)) AS users
FROM bot_sessions
WHERE session_creation_time >= TIMESTAMP '2026-04-01' AND session_creation_time < TIMESTAMP '2026-05-01'
