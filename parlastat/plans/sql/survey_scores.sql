-- The three survey scores of April 2026.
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
SELECT 'effectiveness' AS survey, (yes + no)::BIGINT AS responses,
       CASE WHEN yes + no = 0 THEN 0.0 ELSE yes / (yes + no) END AS score
FROM (SELECT coalesce(sum(sessions) FILTER (WHERE answer = 'yes'), 0) AS yes,
             coalesce(sum(sessions) FILTER (WHERE answer = 'no'), 0) AS no FROM answers WHERE survey = 'effectiveness')
UNION ALL
SELECT 'ces', r::BIGINT, CASE WHEN r = 0 THEN 0.0 ELSE w / r END
FROM (SELECT coalesce(sum(sessions), 0) AS r, coalesce(sum(weight * sessions), 0) AS w FROM answers WHERE survey = 'ces')
UNION ALL
SELECT 'csat', r::BIGINT, CASE WHEN r = 0 THEN 0.0 ELSE pos / r END
FROM (SELECT coalesce(sum(sessions) FILTER (WHERE polarity = 'positive'), 0) AS pos, coalesce(sum(sessions), 0) AS r
      FROM answers WHERE survey = 'csat')
