WITH pushes AS (
  SELECT split_part(substr(message, 10), ' ', 1) AS template, id, session_id, creation_time
  FROM bot_messages
  WHERE message LIKE 'Template %' AND creation_time >= '2026-04-01' AND creation_time < '2026-05-01'
), firsts AS (
  SELECT template, session_id, min(creation_time) AS t FROM pushes GROUP BY ALL
), followed AS (
  SELECT template, session_id,
         EXISTS (SELECT 1 FROM delivery_events e WHERE e.session_id = f.session_id
                 AND e.events_name = 'notification-status-read' AND e.creation_time >= f.t) AS was_read,
         EXISTS (SELECT 1 FROM bot_messages m WHERE m.session_id = f.session_id
                 AND m.msg_from = 'user' AND m.creation_time > f.t) AS answered
  FROM firsts f
), totals AS (
  SELECT template, count(DISTINCT id) AS messages, count(DISTINCT session_id) AS sessions,
         count(DISTINCT left(session_id, 20)) AS users
  FROM pushes GROUP BY template
)
SELECT t.template, t.messages, t.sessions, t.users, count(*) FILTER (was_read) AS read_sessions,
       count(*) FILTER (answered) AS answered_sessions
FROM totals t JOIN followed f USING (template) GROUP BY ALL
