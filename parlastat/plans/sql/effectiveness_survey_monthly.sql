-- Effectiveness rate of April 2026.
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
SELECT DATE '2026-04-01' AS period, yes, no,
       CASE WHEN yes + no = 0 THEN 0.0 ELSE yes / (yes + no) END AS rate,
       CASE WHEN yes + no = 0 THEN 0.0 ELSE no / (yes + no) END AS negative_rate
FROM (SELECT coalesce(sum(sessions) FILTER (WHERE answer = 'yes'), 0)::BIGINT AS yes,
             coalesce(sum(sessions) FILTER (WHERE answer = 'no'), 0)::BIGINT AS no
      FROM answers WHERE survey = 'effectiveness')
