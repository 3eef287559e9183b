-- Survey counts per flow and polarity with subtotals and totals.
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
SELECT survey, flow, polarity, coalesce(sum(sessions), 0)::BIGINT AS sessions
FROM answers WHERE survey IN ('effectiveness', 'csat')
GROUP BY GROUPING SETS ((survey, flow, polarity), (survey, flow), (survey, polarity), (survey))
