-- Distinct Template messages in sessions with a sent event in April 2026.
SELECT DATE '2026-04-01' AS period, count(DISTINCT id) AS push_messages
FROM bot_messages
WHERE starts_with(message, 'Template')
  AND session_id IN (SELECT session_id FROM delivery_events
                     WHERE events_name = 'notification-status-sent'
                       AND creation_time >= TIMESTAMP '2026-04-01' AND creation_time < TIMESTAMP '2026-05-01')
