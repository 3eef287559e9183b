-- Indicators D2 to D6 of March and April 2026, one row per period and indicator.
WITH p AS (
  SELECT * FROM (VALUES (DATE '2026-03-01', TIMESTAMP '2026-03-01', TIMESTAMP '2026-04-01'),
                        (DATE '2026-04-01', TIMESTAMP '2026-04-01', TIMESTAMP '2026-05-01')) t(period, s, e))
SELECT period, 'D2' AS indicator,
       (SELECT count(DISTINCT session_id) FROM bot_sessions
        WHERE session_creation_time >= p.s AND session_creation_time < p.e)::DOUBLE AS value FROM p
UNION ALL
SELECT period, 'D3', (SELECT count(DISTINCT substr(session_id, 1, 20)) FROM bot_sessions
                      WHERE session_creation_time >= p.s AND session_creation_time < p.e)::DOUBLE FROM p
UNION ALL
SELECT period, 'D4', (SELECT count(DISTINCT session_id) FROM bot_sessions
                      WHERE session_creation_time >= p.s AND session_creation_time < p.e
                        AND starting_cause = 'WhatsAppTemplate')::DOUBLE FROM p
UNION ALL
SELECT period, 'D5', (SELECT count(DISTINCT session_id) FROM bot_messages
                      WHERE creation_time >= p.s AND creation_time < p.e AND starts_with(message, 'Template'))::DOUBLE FROM p
UNION ALL
SELECT period, 'D6', (SELECT count(DISTINCT id) FROM bot_messages m
                      WHERE starts_with(m.message, 'Template')
                        AND m.session_id IN (SELECT session_id FROM delivery_events d
                                             WHERE d.events_name = 'notification-status-sent'
                                               AND d.creation_time >= p.s AND d.creation_time < p.e))::DOUBLE FROM p
