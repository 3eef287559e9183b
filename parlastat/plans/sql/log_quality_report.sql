-- Repeated, late, incomplete and unlinked rows of the log tables.
WITH checks AS (
  SELECT 'sessions_repeated' AS check_name, count(*) AS rows_read, count(*) - count(DISTINCT session_id) AS rows_failed FROM bot_sessions
  UNION ALL SELECT 'sessions_late', count(*), count(*) FILTER (WHERE
    (try_cast(year AS INT) = year(session_creation_time) AND try_cast(month AS INT) = month(session_creation_time)
     AND try_cast(day AS INT) = day(session_creation_time)) IS NOT TRUE) FROM bot_sessions
  UNION ALL SELECT 'messages_repeated', count(*), count(*) - count(DISTINCT id) FROM bot_messages
  UNION ALL SELECT 'messages_incomplete', count(*), count(*) FILTER (WHERE msg_from IS NULL OR session_creation_time IS NULL) FROM bot_messages
  UNION ALL SELECT 'messages_unlinked', count(*), count(*) FILTER (WHERE session_id NOT IN (SELECT session_id FROM bot_sessions)) FROM bot_messages
  UNION ALL SELECT 'events_unlinked', count(*), count(*) FILTER (WHERE session_id NOT IN (SELECT session_id FROM bot_sessions)) FROM delivery_events
  UNION ALL SELECT 'variables_unlinked', count(*), count(*) FILTER (WHERE session_id NOT IN (SELECT session_id FROM bot_sessions)) FROM user_vars
  UNION ALL SELECT 'searches_unlinked', count(*), count(*) FILTER (WHERE message_id NOT IN (SELECT id FROM bot_messages)) FROM intent_searches
  UNION ALL SELECT 'responses_unlinked', count(*), count(*) FILTER (WHERE id NOT IN (SELECT id FROM intent_searches)) FROM search_responses
  UNION ALL SELECT 'buttons_unlinked', count(*), count(*) FILTER (WHERE message_id NOT IN (SELECT id FROM bot_messages)) FROM search_buttons)
SELECT check_name, rows_read, rows_failed, rows_failed / rows_read AS share FROM checks
