-- Best in-period search score of each in-period message, April 2026.
SELECT m.id AS message_id, b.best_score
FROM (SELECT DISTINCT id FROM bot_messages WHERE session_creation_time >= TIMESTAMP '2026-04-01' AND session_creation_time < TIMESTAMP '2026-05-01') m
LEFT JOIN (SELECT message_id, max(results_score) AS best_score FROM intent_searches
           WHERE ts >= TIMESTAMP '2026-04-01' AND ts < TIMESTAMP '2026-05-01' GROUP BY message_id) b ON b.message_id = m.id
