-- Distinct sessions per starting cause in April 2026; the push cause is always listed.
WITH c AS (
  SELECT starting_cause, count(DISTINCT session_id) AS sessions
  FROM bot_sessions
  WHERE session_creation_time >= TIMESTAMP '2026-04-01' AND session_creation_time < TIMESTAMP '2026-05-01'
  GROUP BY starting_cause)
SELECT starting_cause, sessions FROM c
UNION ALL
SELECT 'WhatsAppTemplate', 0 WHERE NOT EXISTS (SELECT 1 FROM c WHERE starting_cause = 'WhatsAppTemplate')
