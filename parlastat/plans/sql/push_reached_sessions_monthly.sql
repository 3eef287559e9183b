-- Sessions with a message starting with 'Template' in April 2026, by message time.
SELECT DATE '2026-04-01' AS period, count(DISTINCT session_id) AS sessions_reached
FROM bot_messages
WHERE creation_time >= TIMESTAMP '2026-04-01' AND creation_time < TIMESTAMP '2026-05-01'
  AND starts_with(message, 'Template')
