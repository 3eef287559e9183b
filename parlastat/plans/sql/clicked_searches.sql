-- Searches with a click on a shown intent.
WITH testers AS (SELECT item FROM bot_lists WHERE list_name = 'tester'),
msgs AS (SELECT * FROM bot_messages WHERE session_creation_time >= TIMESTAMP '2026-04-01' AND session_creation_time < TIMESTAMP '2026-05-01'),
q_users AS (
  SELECT DISTINCT substr(m.session_id, 1, 20) AS user_key FROM msgs m
  WHERE m.msg_from = 'user'
    AND m.session_id IN (SELECT session_id FROM bot_sessions WHERE session_creation_time >= TIMESTAMP '2026-04-01' AND session_creation_time < TIMESTAMP '2026-05-01')
    AND m.session_id IN (SELECT session_id FROM user_vars WHERE session_creation_time >= TIMESTAMP '2026-04-01' AND session_creation_time < TIMESTAMP '2026-05-01')
    AND substr(m.session_id, 1, 20) NOT IN (SELECT item FROM testers)),
engaged AS (
  SELECT DISTINCT id, session_id, creation_time, session_creation_time, msg_from, message_type, message, rule_name, topic_path
  FROM msgs WHERE substr(session_id, 1, 20) IN (SELECT user_key FROM q_users)),
seconds AS (
  SELECT *, CASE WHEN date_trunc('second', creation_time) = creation_time THEN creation_time
                 ELSE date_trunc('second', creation_time) + INTERVAL 1 SECOND END AS second
  FROM engaged WHERE creation_time >= TIMESTAMP '2026-04-01'),
dedup AS (
  SELECT * FROM seconds
  QUALIFY row_number() OVER (PARTITION BY session_id, second, msg_from, rule_name ORDER BY creation_time, id) = 1),
collapsed AS (
  SELECT id, session_id, creation_time, msg_from, message_type, rule_name FROM (
    SELECT *, lead(msg_from) OVER w AS nf, lead(1) OVER w AS has_next
    FROM dedup WINDOW w AS (PARTITION BY session_id ORDER BY creation_time, id))
  WHERE has_next IS NULL OR msg_from IS NULL OR nf IS NULL OR nf <> msg_from),
letters AS (
  SELECT id AS message_id, session_id, CASE WHEN nf = 'bot' THEN nr END AS next_rule,
         coalesce(CASE WHEN nf = 'bot' THEN nr END
                  = (SELECT min(item) FROM bot_lists WHERE list_name = 'invalid_letter_rule'), false) AS invalid_letter
  FROM (SELECT *, lead(msg_from) OVER w AS nf, lead(rule_name) OVER w AS nr
        FROM collapsed WINDOW w AS (PARTITION BY session_id ORDER BY creation_time, id))
  WHERE msg_from = 'user' AND message_type = 'Text'),
s AS (
  SELECT *, coalesce(nullif(parent_intent_id, ''), results_intent_id) AS shown_id,
         coalesce(nullif(parent_intent_name, ''), results_intent_name) AS shown_name
  FROM intent_searches WHERE ts >= TIMESTAMP '2026-04-01' AND ts < TIMESTAMP '2026-05-01'),
r AS (SELECT id, ts AS response_ts, response_message, response_intent_id FROM search_responses WHERE ts >= TIMESTAMP '2026-04-01' AND ts < TIMESTAMP '2026-05-01'),
reactions AS (
  SELECT s.id, s.ts, s.session_id, s.message_id, s.message, s.shown_id, s.shown_name, s.results_score,
         r.response_message, r.response_intent_id
  FROM s LEFT JOIN r ON s.id = r.id
  QUALIFY row_number() OVER (PARTITION BY s.session_id, s.ts, s.id, s.message, s.shown_id, r.response_message
                             ORDER BY s.results_score DESC NULLS LAST, s.shown_name ASC NULLS LAST,
                                      r.response_ts ASC NULLS LAST, s.message_id ASC NULLS FIRST,
                                      r.response_intent_id ASC NULLS FIRST) = 1),
btn_raw AS (
  SELECT * FROM search_buttons
  WHERE try_cast(year AS INT) BETWEEN 1 AND 9999 AND try_cast(month AS INT) BETWEEN 1 AND 12
    AND try_cast(day AS INT) BETWEEN 1 AND 31
    AND CAST(try_strptime(printf('%04d-%02d-%02d', try_cast(year AS INT), try_cast(month AS INT), try_cast(day AS INT)),
                          '%Y-%m-%d') AS DATE) >= DATE '2026-04-01'
    AND CAST(try_strptime(printf('%04d-%02d-%02d', try_cast(year AS INT), try_cast(month AS INT), try_cast(day AS INT)),
                          '%Y-%m-%d') AS DATE) < DATE '2026-05-01'
    AND ts >= TIMESTAMP '2026-04-01' AND ts < TIMESTAMP '2026-05-01'
    AND message IS NOT NULL AND message <> ''
    AND substr(session_id, 1, 20) NOT IN (SELECT item FROM testers)
    AND one_shot AND type IN ('oneShot', 'oneShotSearch')),
clicks AS (SELECT * FROM reactions WHERE 'RuleBuilder:' || shown_id = response_intent_id),
clicked AS (
  SELECT id, session_id, message_id, shown_id FROM clicks
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY results_score DESC NULLS LAST, shown_id ASC NULLS LAST) = 1),
one_shots AS (
  SELECT id, session_id, message_id, ts FROM btn_raw
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts, results_index) = 1),
open AS (
  SELECT * FROM reactions
  WHERE message_id IS NULL OR message_id NOT IN (
    SELECT message_id FROM clicks WHERE message_id IS NOT NULL
    UNION SELECT message_id FROM btn_raw WHERE message_id IS NOT NULL)),
unresolved AS (
  SELECT id, session_id, message_id, max(results_score) OVER (PARTITION BY id) AS best_score,
         response_message, response_intent_id
  FROM open
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY results_score DESC NULLS LAST, shown_id ASC NULLS LAST,
                             session_id ASC NULLS FIRST, message_id ASC NULLS FIRST, response_message ASC NULLS FIRST,
                             response_intent_id ASC NULLS FIRST) = 1)
SELECT * FROM clicked
