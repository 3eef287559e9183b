-- Per day of April 2026: conversations, users and push-opened sessions.
SELECT CAST(session_creation_time AS DATE) AS date,
       count(DISTINCT session_id) AS conversations,
       count(DISTINCT substr(session_id, 1, 20)) AS users,
       count(DISTINCT CASE WHEN starting_cause = 'WhatsAppTemplate' THEN session_id END) AS push_opened
FROM bot_sessions
WHERE session_creation_time >= TIMESTAMP '2026-04-01' AND session_creation_time < TIMESTAMP '2026-05-01'
GROUP BY 1
