-- Bot and web effectiveness weighted by responses (web: 0.8017 on 25478).
WITH rs AS (
  SELECT rule_name, count(DISTINCT session_id) AS sessions
  FROM bot_messages
  WHERE session_creation_time >= TIMESTAMP '2026-04-01' AND session_creation_time < TIMESTAMP '2026-05-01'
    AND contains(rule_name, 'CXF')
  GROUP BY rule_name),
answers AS (
  SELECT c.survey, c.flow, c.answer, c.rule_name, c.polarity, c.weight,
         coalesce(CASE WHEN c.survey = 'csat'
                       THEN (SELECT sum(rs.sessions) FROM rs WHERE trim(rs.rule_name) = c.rule_name)
                       ELSE (SELECT sum(rs.sessions) FROM rs WHERE rs.rule_name = c.rule_name) END, 0)::BIGINT AS sessions
  FROM survey_codebook c)
, bot AS (
  SELECT 'bot' AS channel, (yes + no)::BIGINT AS responses, CASE WHEN yes + no = 0 THEN 0.0 ELSE yes / (yes + no) END AS rate
  FROM (SELECT coalesce(sum(sessions) FILTER (WHERE answer = 'yes'), 0) AS yes,
               coalesce(sum(sessions) FILTER (WHERE answer = 'no'), 0) AS no FROM answers WHERE survey = 'effectiveness')),
ch AS (SELECT * FROM bot UNION ALL SELECT 'web', 25478, 0.8017),
tot AS (SELECT sum(responses) AS t FROM ch)
SELECT channel, responses, rate, CASE WHEN t > 0 THEN responses / t END AS weight,
       CASE WHEN t > 0 THEN responses / t * rate END AS contribution
FROM ch, tot
UNION ALL
SELECT 'blended', t::BIGINT, CASE WHEN t > 0 THEN sum(responses / t * rate) END, CASE WHEN t > 0 THEN 1.0 END,
       CASE WHEN t > 0 THEN sum(responses / t * rate) END
FROM ch, tot GROUP BY t
