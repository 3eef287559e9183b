-- Customer satisfaction rate of April 2026.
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
SELECT DATE '2026-04-01' AS period, positive, responses, csat,
       CASE WHEN csat >= 0.8 THEN 1 WHEN csat >= 0.6 THEN 2 WHEN csat >= 0.4 THEN 3 ELSE 4 END AS band
FROM (SELECT positive, responses, CASE WHEN responses = 0 THEN 0.0 ELSE positive / responses END AS csat
      FROM (SELECT coalesce(sum(sessions) FILTER (WHERE polarity = 'positive'), 0)::BIGINT AS positive,
                   coalesce(sum(sessions), 0)::BIGINT AS responses
            FROM answers WHERE survey = 'csat'))
