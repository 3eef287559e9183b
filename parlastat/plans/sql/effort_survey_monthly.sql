-- Customer effort score of April 2026.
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
SELECT DATE '2026-04-01' AS period, responses, weighted, ces,
       CASE WHEN ces <= 2 THEN 1 WHEN ces <= 3 THEN 2 WHEN ces <= 4 THEN 3 ELSE 4 END AS band
FROM (SELECT responses, weighted, CASE WHEN responses = 0 THEN 0.0 ELSE weighted / responses END AS ces
      FROM (SELECT coalesce(sum(sessions), 0)::BIGINT AS responses,
                   coalesce(sum(weight * sessions), 0)::BIGINT AS weighted
            FROM answers WHERE survey = 'ces'))
